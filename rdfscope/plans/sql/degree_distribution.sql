-- Vertices per undirected degree (self-loops excluded).
WITH vertices AS (
    SELECT subject AS node FROM statements
    UNION
    SELECT object AS node FROM statements WHERE starts_with(object, '<')
),
ids AS (SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS id, node FROM vertices),
pairs AS (SELECT DISTINCT least(subject, object) AS a, greatest(subject, object) AS b
          FROM statements WHERE starts_with(object, '<') AND subject <> object),
ends AS (SELECT a AS node FROM pairs UNION ALL SELECT b AS node FROM pairs),
counted AS (SELECT node, count(*) AS d FROM ends GROUP BY node),
degrees AS (SELECT ids.id, ids.node, CAST(coalesce(counted.d, 0) AS BIGINT) AS degree
            FROM ids LEFT JOIN counted ON counted.node = ids.node)
SELECT degree, CAST(count(*) AS BIGINT) AS vertices FROM degrees GROUP BY degree
