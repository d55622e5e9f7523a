-- Vertices without any IRI link (self-loops count as links).
WITH vertices AS (
    SELECT subject AS node FROM statements
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
),
ids AS (SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS id, node FROM vertices),
linked AS (
    SELECT subject AS node FROM statements WHERE starts_with(object, '<')
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
)
SELECT id, node FROM ids WHERE node NOT IN (SELECT node FROM linked)
