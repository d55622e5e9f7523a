-- Subjects with a statement pointing at themselves.
SELECT subject, CAST(count(*) AS BIGINT) AS statements, list_sort(list(DISTINCT predicate)) AS predicates
FROM statements WHERE object = subject GROUP BY subject
