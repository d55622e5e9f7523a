-- Symmetric link rows with terms replaced by vertex ids.
WITH vertices AS (
    SELECT subject AS node FROM statements
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
),
ids AS (SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS id, node FROM vertices),
links AS (
    SELECT subject AS src, object AS dst FROM statements WHERE starts_with(object, '<')
    UNION ALL
    SELECT object AS src, subject AS dst FROM statements WHERE starts_with(object, '<')
    UNION ALL
    SELECT subject AS src, CAST(NULL AS VARCHAR) AS dst FROM statements WHERE NOT starts_with(object, '<')
)
SELECT a.id AS src_id, b.id AS dst_id
FROM links JOIN ids a ON links.src = a.node LEFT JOIN ids b ON links.dst = b.node
