-- Each type of a typed subject paired with each of its other predicates (null when none).
WITH t AS (SELECT DISTINCT subject, object AS type FROM statements WHERE lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')),
p AS (SELECT DISTINCT subject, predicate FROM statements WHERE NOT lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'))
SELECT t.subject, t.type, p.predicate FROM t LEFT JOIN p ON p.subject = t.subject
