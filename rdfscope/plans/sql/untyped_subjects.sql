-- Subjects without a type statement (ignoring case).
SELECT subject, CAST(count(*) AS BIGINT) AS statements, CAST(count(DISTINCT predicate) AS BIGINT) AS predicates
FROM statements GROUP BY subject
HAVING count(*) FILTER (WHERE lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')) = 0
