"""rdfscope: analytics over large RDF dumps on Apache Spark.

Loads N-Triples, N-Quads and tab-separated triple dumps into DataFrames, sorts
and filters them, profiles predicates and whole datasets, measures how
structured a dataset is (type coverage and coherence), and exports the link
graph as integer adjacency lists for graph partitioners such as METIS.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and distributes the work.

Modules:

- ``rdfscope.functions``: term tests, the rdf:type tests and the line grammar.
- ``rdfscope.sources``: line loaders for N-Triples, N-Quads and tab-separated
  triples, and the tab-separated writer every job uses.
- ``rdfscope.operators``: profiles, vocabularies, structure, graph and sorting.
- ``rdfscope.plans``: the batch jobs that write reports, and one function per
  named query over a folder of tables.
- ``rdfscope.streaming``: incremental, restartable versions of the load,
  filter and statistics jobs.
"""

__version__ = "0.1.0"
