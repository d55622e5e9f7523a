WITH first AS (
  SELECT subject AS node FROM statements UNION SELECT object FROM statements WHERE starts_with(object, '<')
), latest AS (
  SELECT subject AS node FROM next_statements UNION SELECT object FROM next_statements WHERE starts_with(object, '<')
), every AS (
  SELECT node, 1 AS version FROM first
  UNION ALL SELECT node, 2 FROM latest WHERE node NOT IN (SELECT node FROM first)
)
SELECT row_number() OVER (ORDER BY version, node) AS id, node, node IN (SELECT node FROM latest) AS in_latest FROM every
