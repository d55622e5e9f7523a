-- Statements that fail the regular-expression type test.
SELECT subject, predicate, object FROM statements WHERE NOT regexp_matches(predicate, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
