-- Statements whose predicate is not exactly rdf:type.
SELECT subject, predicate, object FROM statements WHERE predicate <> '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
