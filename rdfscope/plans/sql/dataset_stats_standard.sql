-- Ten dataset measures with exact distincts, any IRI a uri, entities as typed subjects.
WITH profile AS (
SELECT predicate,
       CAST(count(DISTINCT subject) AS BIGINT) AS subjects,
       CAST(count(DISTINCT object) AS BIGINT) AS objects,
       CAST(count(*) AS BIGINT) AS triples,
       CAST(count(*) FILTER (WHERE starts_with(object, '_:')) AS BIGINT) AS blank_nodes,
       CAST(count(*) FILTER (WHERE NOT starts_with(object, '_:') AND NOT starts_with(object, '<')) AS BIGINT) AS literals,
       CAST(count(*) FILTER (WHERE starts_with(object, '<')) AS BIGINT) AS uris
FROM statements GROUP BY predicate
)
SELECT coalesce((SELECT avg(objects) FROM profile), 'NaN'::DOUBLE) AS avg_in,
       coalesce((SELECT avg(subjects) FROM profile), 'NaN'::DOUBLE) AS avg_out,
       CAST(coalesce((SELECT sum(triples) FROM profile), 0) AS BIGINT) AS triples,
       CAST(coalesce((SELECT sum(blank_nodes) FROM profile), 0) AS BIGINT) AS blank_nodes,
       CAST(coalesce((SELECT sum(literals) FROM profile), 0) AS BIGINT) AS literals,
       CAST(coalesce((SELECT sum(uris) FROM profile), 0) AS BIGINT) AS uris,
       (SELECT CAST(count(DISTINCT subject) AS BIGINT) FROM statements WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>') AS entities,
       (SELECT CAST(count(DISTINCT subject) AS BIGINT) FROM statements) AS subjects,
       (SELECT CAST(count(DISTINCT object) AS BIGINT) FROM statements) AS objects,
       (SELECT CAST(count(DISTINCT object) AS BIGINT) FROM statements WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>') AS classes
