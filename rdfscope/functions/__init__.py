"""Column expressions over RDF terms: term kinds, rdf:type tests, line grammar."""
