-- Type statements by the regular-expression test.
SELECT subject, predicate, object FROM statements WHERE regexp_matches(predicate, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
