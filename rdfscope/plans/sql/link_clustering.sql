-- Linked pairs among each vertex's neighbours, and their share of all its pairs.
WITH vertices AS (
    SELECT subject AS node FROM statements
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
),
ids AS (SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS id, node FROM vertices),
pairs AS (
    SELECT subject AS x, object AS y FROM statements WHERE starts_with(object, '<') AND subject <> object
    UNION
    SELECT object AS x, subject AS y FROM statements WHERE starts_with(object, '<') AND subject <> object
),
links AS (SELECT a.id AS src, b.id AS dst FROM pairs JOIN ids a ON pairs.x = a.node JOIN ids b ON pairs.y = b.node),
degrees AS (SELECT src AS id, count(*) AS degree FROM links GROUP BY src),
found AS (
    SELECT a.src AS id, count(*) AS triangles
    FROM links a JOIN links b ON a.src = b.src AND a.dst < b.dst JOIN links c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT ids.id, CAST(coalesce(triangles, 0) AS BIGINT) AS triangles,
       CASE WHEN degree > 1 THEN coalesce(triangles, 0) / (degree * (degree - 1) / 2) ELSE 0.0 END AS clustering
FROM ids LEFT JOIN degrees ON degrees.id = ids.id LEFT JOIN found ON found.id = ids.id
