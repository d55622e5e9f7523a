WITH uses AS (
  SELECT subject, predicate, count(DISTINCT object) AS n FROM statements GROUP BY ALL
), records AS (
  SELECT subject, list(predicate ORDER BY predicate) AS predicates FROM uses GROUP BY subject
), sums AS (
  SELECT predicates, predicate, sum(n)::BIGINT AS n, count(*) AS subjects
  FROM uses JOIN records USING (subject) GROUP BY ALL
)
SELECT predicates, max(subjects) AS subjects, list(n ORDER BY predicate) AS occurrences
FROM sums GROUP BY predicates
