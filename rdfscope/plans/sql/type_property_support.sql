-- Share of a type's instances that use each property.
WITH t AS (SELECT DISTINCT subject, object AS type FROM statements WHERE lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')),
p AS (SELECT DISTINCT subject, predicate FROM statements WHERE NOT lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')),
inst AS (SELECT type, count(*) AS instances FROM t GROUP BY type),
having_p AS (SELECT t.type, p.predicate, count(*) AS with_predicate FROM t JOIN p ON p.subject = t.subject GROUP BY t.type, p.predicate)
SELECT having_p.type, predicate, CAST(instances AS BIGINT) AS instances, CAST(with_predicate AS BIGINT) AS with_predicate,
       with_predicate / instances AS support
FROM having_p JOIN inst ON inst.type = having_p.type
