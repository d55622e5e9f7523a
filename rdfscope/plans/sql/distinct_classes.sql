-- Objects of type statements by the regular-expression test.
SELECT DISTINCT object AS class FROM statements WHERE regexp_matches(predicate, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
