-- Per (context, predicate) profile; a null context is its own group.
SELECT context, predicate,
       CAST(count(DISTINCT subject) AS BIGINT) AS subjects,
       CAST(count(DISTINCT object) AS BIGINT) AS objects,
       CAST(count(*) AS BIGINT) AS triples,
       CAST(count(*) FILTER (WHERE starts_with(object, '_:')) AS BIGINT) AS blank_nodes,
       CAST(count(*) FILTER (WHERE NOT starts_with(object, '_:') AND NOT starts_with(object, '<')) AS BIGINT) AS literals,
       CAST(count(*) FILTER (WHERE starts_with(object, '<')) AS BIGINT) AS uris
FROM statements GROUP BY context, predicate
