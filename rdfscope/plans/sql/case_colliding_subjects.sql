-- Lower-cased subjects with at least two exact spellings.
WITH per_subject AS (SELECT subject, count(*) AS n FROM statements GROUP BY subject)
SELECT lower(subject) AS folded, list_sort(list(subject)) AS spellings, CAST(sum(n) AS BIGINT) AS statements
FROM per_subject GROUP BY lower(subject) HAVING count(*) >= 2
