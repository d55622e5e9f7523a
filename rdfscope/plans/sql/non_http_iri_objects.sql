-- IRI objects that are not http IRIs, per predicate.
SELECT predicate, CAST(count(*) AS BIGINT) AS statements, CAST(count(DISTINCT object) AS BIGINT) AS objects
FROM statements WHERE starts_with(object, '<') AND NOT starts_with(object, '<http:')
GROUP BY predicate
