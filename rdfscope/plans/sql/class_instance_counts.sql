-- Per class: type statements and distinct instances (type test ignoring case).
SELECT object AS class, CAST(count(*) AS BIGINT) AS type_statements, CAST(count(DISTINCT subject) AS BIGINT) AS instances
FROM statements WHERE lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>') GROUP BY object
