-- Weighted mean of the type coverages (type test ignoring case).
WITH t AS (SELECT DISTINCT subject, object AS type FROM statements WHERE lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')),
p AS (SELECT DISTINCT subject, predicate FROM statements WHERE NOT lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')),
np AS (SELECT subject, count(*) AS n FROM p GROUP BY subject),
sizes AS (
    SELECT t.type, count(*) AS i, coalesce(sum(np.n), 0) AS oc, sum(greatest(coalesce(np.n, 0), 1)) AS incidence_rows
    FROM t LEFT JOIN np ON np.subject = t.subject GROUP BY t.type
),
props AS (SELECT t.type, count(DISTINCT p.predicate) AS pp FROM t JOIN p ON p.subject = t.subject GROUP BY t.type),
coverage AS (
    SELECT sizes.type,
           CASE WHEN oc = 0 THEN 0.0 ELSE oc / (coalesce(pp, 0) * i) END AS coverage,
           CAST(coalesce(pp, 0) + i AS BIGINT) AS weight,
           CAST(incidence_rows AS BIGINT) AS incidence_rows
    FROM sizes LEFT JOIN props ON props.type = sizes.type
)
SELECT coalesce(sum(weight * coverage) / sum(weight), 0.0) AS coherence FROM coverage
