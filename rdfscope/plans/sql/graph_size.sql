-- Vertices and distinct directed non-literal links.
WITH vertices AS (
    SELECT subject AS node FROM statements
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
),
ids AS (SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS id, node FROM vertices)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM vertices) AS vertices,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT subject, object FROM statements
                                              WHERE NOT starts_with(object, '"'))) AS edges
