-- Predicates accepted by at least one of the three type tests.
SELECT predicate,
       regexp_matches(predicate, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type') AS regex_match,
       lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>') AS ignore_case_match,
       predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AS exact_match,
       CAST(count(*) AS BIGINT) AS statements
FROM statements GROUP BY predicate
HAVING regexp_matches(predicate, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type') OR lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>') OR predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
