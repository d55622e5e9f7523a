-- Links between instances of class pairs (exact type test).
WITH typed AS (SELECT DISTINCT subject AS term, object AS class FROM statements WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'),
links AS (SELECT subject, object FROM statements WHERE predicate <> '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND starts_with(object, '<'))
SELECT s.class AS source_class, o.class AS target_class,
       CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT (links.subject, links.object)) AS BIGINT) AS links_distinct
FROM links JOIN typed s ON links.subject = s.term JOIN typed o ON links.object = o.term
GROUP BY s.class, o.class
