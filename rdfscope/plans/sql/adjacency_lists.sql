-- Distinct neighbour ids per vertex, self-loops kept.
WITH vertices AS (
    SELECT subject AS node FROM statements
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
),
ids AS (SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS id, node FROM vertices),
pairs AS (
    SELECT subject AS x, object AS y FROM statements WHERE starts_with(object, '<')
    UNION
    SELECT object AS x, subject AS y FROM statements WHERE starts_with(object, '<')
),
enc AS (SELECT a.id AS src, b.id AS dst FROM pairs JOIN ids a ON pairs.x = a.node JOIN ids b ON pairs.y = b.node),
lists AS (SELECT src, list_sort(list(DISTINCT dst)) AS neighbors FROM enc GROUP BY src)
SELECT ids.id,
       coalesce(lists.neighbors, CAST([] AS BIGINT[])) AS neighbors,
       CAST(len(coalesce(lists.neighbors, CAST([] AS BIGINT[]))) AS BIGINT) AS degree
FROM ids LEFT JOIN lists ON lists.src = ids.id
