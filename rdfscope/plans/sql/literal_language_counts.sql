-- Literal objects per predicate and lower-cased language tag.
WITH lits AS (
    SELECT predicate, object,
           nullif(lower(regexp_extract(object, '(?s)^".*"@([^"]*)$', 1)), '') AS tag
    FROM statements WHERE starts_with(object, '"')
)
SELECT predicate, tag, CAST(count(*) AS BIGINT) AS literals, CAST(count(DISTINCT object) AS BIGINT) AS distinct_literals
FROM lits GROUP BY predicate, tag
