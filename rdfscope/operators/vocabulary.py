"""A dump against its vocabulary: types that follow from it, and statements that break it.

A vocabulary is a set of triples that declares classes and properties. Terms
compare as exact strings. The vocabulary side of every join is small next to
the dump; adaptive execution broadcasts it where its measured size allows
and splits hot predicates and classes where it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfscope.functions import terms
from rdfscope.session import Workspace

SUBCLASS_OF = "<http://www.w3.org/2000/01/rdf-schema#subClassOf>"
DOMAIN = "<http://www.w3.org/2000/01/rdf-schema#domain>"
DATATYPE_PROPERTY = "<http://www.w3.org/2002/07/owl#DatatypeProperty>"
OBJECT_PROPERTY = "<http://www.w3.org/2002/07/owl#ObjectProperty>"


def superclasses(vocabulary: DataFrame) -> DataFrame:
    """``class, superclass`` over any number of subclass steps; a class on a cycle is its own superclass.

    Each round joins the known paths with themselves, which doubles their
    length, so a hierarchy of depth d takes about log2(d) rounds.
    """
    work = Workspace(vocabulary.sparkSession, "superclasses")
    steps = vocabulary.filter(F.col("predicate") == SUBCLASS_OF)
    paths = work.store(steps.select(F.col("subject").alias("class"), F.col("object").alias("superclass")).distinct())
    known, before = paths.count(), 0
    while known > before:
        onward = paths.select(F.col("class").alias("superclass"), F.col("superclass").alias("top"))
        longer = paths.join(onward, "superclass").select("class", F.col("top").alias("superclass"))
        after = work.store(paths.unionByName(longer).distinct())
        work.drop(paths)
        paths, before, known = after, known, after.count()
    return paths


def inferred_types(triples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``subject, class, stated``: every class of every subject, and whether the dump itself says so.

    A subject has the classes that the dump states, those that are domains of
    its predicates, and all superclasses of both.
    """
    stated = triples.filter(terms.is_type_exact("predicate")).select("subject", F.col("object").alias("class"), F.lit(True).alias("stated"))
    domains = vocabulary.filter(F.col("predicate") == DOMAIN).select(F.col("subject").alias("predicate"), F.col("object").alias("class"))
    implied = triples.join(domains.distinct(), "predicate").select("subject", "class", F.lit(False).alias("stated"))

    def merged(*found: DataFrame) -> DataFrame:
        return found[0].unionByName(found[1]).groupBy("subject", "class").agg(F.bool_or("stated").alias("stated"))

    direct = Workspace(triples.sparkSession, "types").store(merged(stated, implied))
    above = direct.join(superclasses(vocabulary), "class").select("subject", F.col("superclass").alias("class"), F.lit(False).alias("stated"))
    return merged(direct, above)


def with_problem(triples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``triples`` plus ``problem``, null where a statement keeps to the vocabulary.

    - ``undeclared_class``: a type statement whose object is no declared class;
    - ``undeclared_property``: a predicate declared as neither kind of property;
    - ``literal_expected``, ``resource_expected``: the wrong kind of object for
      a predicate that is declared as one kind of property only.
    """
    kinds = {"_class": terms.OWL_CLASS, "_datatype": DATATYPE_PROPERTY, "_object": OBJECT_PROPERTY}
    types = vocabulary.filter(terms.is_type_exact("predicate") & F.col("object").isin(*kinds.values()))
    declared = types.groupBy(F.col("subject").alias("_term")).agg(*[F.bool_or(F.col("object") == kind).alias(name) for name, kind in kinds.items()])
    is_type = terms.is_type_exact("predicate")
    checked = triples.withColumn("_term", F.when(is_type, F.col("object")).otherwise(F.col("predicate"))).join(declared, "_term", "left")
    a_class, datatype, resource = (F.coalesce(F.col(name), F.lit(False)) for name in kinds)
    literal = terms.is_literal("object")
    problem = (
        F.when(is_type, F.when(~a_class, "undeclared_class"))
        .when(~datatype & ~resource, "undeclared_property")
        .when(datatype & ~resource & ~literal, "literal_expected")
        .when(resource & ~datatype & literal, "resource_expected")
    )
    return checked.select(*triples.columns, problem.alias("problem"))
