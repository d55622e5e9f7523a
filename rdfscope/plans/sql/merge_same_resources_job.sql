-- Names that sameAs connects become the smallest of them; what declared the sameness is left out.
WITH RECURSIVE declared AS (
    SELECT subject AS a, object AS b FROM next_statements
    WHERE predicate = '<http://www.w3.org/2002/07/owl#sameAs>' AND NOT starts_with(object, '"')
),
links AS (SELECT a, b FROM declared UNION SELECT b, a FROM declared),
reached AS (
    SELECT a AS node, a AS other FROM links
    UNION
    SELECT reached.node, links.b FROM reached JOIN links ON links.a = reached.other
),
names AS (SELECT node, min(other) AS name FROM reached GROUP BY node)
SELECT DISTINCT coalesce(s.name, subject) AS subject, predicate, coalesce(o.name, object) AS object, context
FROM next_statements LEFT JOIN names s ON s.node = subject LEFT JOIN names o ON o.node = object
WHERE predicate <> '<http://www.w3.org/2002/07/owl#sameAs>' OR starts_with(object, '"')
