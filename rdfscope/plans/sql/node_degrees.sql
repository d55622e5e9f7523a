-- Directed in- and out-degree over distinct IRI links.
WITH vertices AS (
    SELECT subject AS node FROM statements
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
),
ids AS (SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS id, node FROM vertices),
links AS (SELECT DISTINCT subject, object FROM statements WHERE starts_with(object, '<')),
outd AS (SELECT subject AS node, count(*) AS d FROM links GROUP BY subject),
ind AS (SELECT object AS node, count(*) AS d FROM links GROUP BY object)
SELECT ids.id, ids.node,
       CAST(coalesce(outd.d, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(ind.d, 0) AS BIGINT) AS in_degree
FROM ids LEFT JOIN outd ON outd.node = ids.node LEFT JOIN ind ON ind.node = ids.node
