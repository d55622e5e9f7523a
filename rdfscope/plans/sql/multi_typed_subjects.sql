-- Subjects with at least two distinct types (ignoring case in the type test).
SELECT subject, list_sort(list(DISTINCT object)) AS types, CAST(count(DISTINCT object) AS BIGINT) AS type_count
FROM statements WHERE lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')
GROUP BY subject HAVING count(DISTINCT object) >= 2
