-- Objects of exact type statements.
SELECT DISTINCT object AS class FROM statements WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
