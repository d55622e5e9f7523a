-- Unordered pairs of different terms linked both ways.
WITH links AS (SELECT DISTINCT subject, object FROM statements WHERE starts_with(object, '<') AND subject <> object)
SELECT a.subject AS node_a, a.object AS node_b
FROM links a JOIN links b ON a.subject = b.object AND a.object = b.subject
WHERE a.subject < a.object
