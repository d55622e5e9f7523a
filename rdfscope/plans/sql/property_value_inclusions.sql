-- Ordered pairs of different value sets where no term of the first is missing from the second.
WITH uses AS (
    SELECT predicate, 'subject' AS position, subject AS term FROM statements
    UNION
    SELECT predicate, 'object' AS position, object AS term FROM statements
),
sizes AS (SELECT predicate, position, CAST(count(*) AS BIGINT) AS terms FROM uses GROUP BY ALL),
shared AS (
    SELECT a.predicate, a.position, b.predicate AS in_predicate, b.position AS in_position, CAST(count(*) AS BIGINT) AS terms
    FROM uses a JOIN uses b USING (term)
    WHERE (a.predicate, a.position) <> (b.predicate, b.position)
    GROUP BY ALL
)
SELECT predicate, position, in_predicate, in_position, terms
FROM shared JOIN sizes USING (predicate, position, terms)
