-- Columns of the tables that hold one class each: how often filled, whether lists, and the type that fits all values.
WITH dump AS (
    SELECT unnest(regexp_extract(replace(line, chr(9), ' '),
               '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$',
               ['subject', 'predicate', 'object']))
    FROM nt_lines
),
valued AS (
    SELECT DISTINCT *, string_split(object, '"')[2] AS lexical, string_split(object, '"^^')[-1] AS datatype
    FROM dump WHERE predicate NOT IN ('', '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')
),
typed AS (
    SELECT subject, predicate, object,
           CASE WHEN NOT starts_with(object, '"') THEN 'string'
                WHEN datatype = '<http://www.w3.org/2001/XMLSchema#integer>' AND regexp_full_match(lexical, '[+-]?[0-9]+')
                     AND TRY_CAST(lexical AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'bigint'
                WHEN datatype = '<http://www.w3.org/2001/XMLSchema#double>'
                     AND regexp_full_match(lexical, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'double'
                WHEN datatype = '<http://www.w3.org/2001/XMLSchema#date>' AND regexp_full_match(lexical, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND TRY_CAST(lexical AS DATE) IS NOT NULL THEN 'date'
                ELSE 'string' END AS value_type
    FROM valued
),
cells AS (
    SELECT subject, predicate, count(*) AS n, min(value_type) AS lowest, max(value_type) AS highest FROM typed GROUP BY ALL
),
classes AS (
    SELECT DISTINCT subject, object AS class FROM dump WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
)
SELECT class, predicate, count(*) AS filled, max(n) > 1 AS repeated,
       CASE WHEN min(lowest) = max(highest) THEN min(lowest) ELSE 'string' END AS value_type
FROM cells JOIN classes USING (subject)
GROUP BY class, predicate
