WITH pairs AS (
  SELECT DISTINCT predicate, subject, lower(replace(subject, 'Σ', 'σ')) AS folded FROM next_statements
), runs AS (
  SELECT predicate, folded IS DISTINCT FROM lag(folded) OVER (PARTITION BY predicate ORDER BY subject) AS begins FROM pairs
)
SELECT predicate, count(*) FILTER (WHERE begins) AS subjects_compat, count(*) AS subjects_exact FROM runs GROUP BY predicate
