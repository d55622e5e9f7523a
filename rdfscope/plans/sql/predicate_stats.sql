-- Per predicate; subjects counts runs of case-insensitively equal subjects in byte order,
-- and only <http: objects are uris.
WITH pairs AS (SELECT DISTINCT predicate, subject FROM statements),
runs AS (
    SELECT predicate,
           CAST(count(*) FILTER (WHERE prev IS NULL OR lower(prev) <> lower(subject)) AS BIGINT) AS subjects
    FROM (SELECT predicate, subject, lag(subject) OVER (PARTITION BY predicate ORDER BY subject) AS prev FROM pairs)
    GROUP BY predicate
),
base AS (
    SELECT predicate,
           CAST(count(DISTINCT object) AS BIGINT) AS objects,
           CAST(count(*) AS BIGINT) AS triples,
           CAST(count(*) FILTER (WHERE starts_with(object, '_:')) AS BIGINT) AS blank_nodes,
           CAST(count(*) FILTER (WHERE NOT starts_with(object, '_:') AND NOT starts_with(object, '<http:')) AS BIGINT) AS literals,
           CAST(count(*) FILTER (WHERE starts_with(object, '<http:')) AS BIGINT) AS uris
    FROM statements GROUP BY predicate
)
SELECT base.predicate, runs.subjects, objects, triples, blank_nodes, literals, uris
FROM base JOIN runs ON runs.predicate = base.predicate
