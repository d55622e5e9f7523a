-- Vertices numbered 1..V in byte order.
WITH vertices AS (
    SELECT subject AS node FROM statements
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
),
ids AS (SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS id, node FROM vertices)
SELECT id, node FROM ids
