-- Ten dataset measures rolled up from the classic predicate profile.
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
),
profile AS (
    SELECT base.predicate, runs.subjects, objects, triples, blank_nodes, literals, uris
    FROM base JOIN runs ON runs.predicate = base.predicate
)
SELECT coalesce((SELECT avg(objects) FROM profile), 'NaN'::DOUBLE) AS avg_in,
       coalesce((SELECT avg(subjects) FROM profile), 'NaN'::DOUBLE) AS avg_out,
       CAST(coalesce((SELECT sum(triples) FROM profile), 0) AS BIGINT) AS triples,
       CAST(coalesce((SELECT sum(blank_nodes) FROM profile), 0) AS BIGINT) AS blank_nodes,
       CAST(coalesce((SELECT sum(literals) FROM profile), 0) AS BIGINT) AS literals,
       CAST(coalesce((SELECT sum(uris) FROM profile), 0) AS BIGINT) AS uris,
       CAST(coalesce((SELECT arg_max(triples, predicate) FROM profile WHERE lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')), 0) AS BIGINT) AS entities,
       (SELECT CAST(count(DISTINCT subject) AS BIGINT) FROM statements) AS subjects,
       (SELECT CAST(count(DISTINCT object) AS BIGINT) FROM statements) AS objects,
       (SELECT CAST(count(DISTINCT object) AS BIGINT) FROM statements WHERE regexp_matches(predicate, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')) AS classes
