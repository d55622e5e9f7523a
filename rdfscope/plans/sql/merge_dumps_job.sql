-- Distinct statements of three dumps, with the number of lines that state each.
WITH nt AS (
    SELECT unnest(regexp_extract(replace(line, chr(9), ' '),
               '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$',
               ['subject', 'predicate', 'object']))
    FROM nt_lines
),
nq AS (
    SELECT unnest(regexp_extract(replace(line, chr(9), ' '),
               '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$',
               ['subject', 'predicate', 'object', 'context']))
    FROM nq_lines
),
tab AS (
    SELECT unnest(regexp_extract(replace(line, chr(9), ' '),
               '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *(?:\. *)?(?:#.*)?$',
               ['subject', 'predicate', 'object']))
    FROM tsv_lines
),
merged AS (SELECT * FROM nt UNION ALL SELECT subject, predicate, object FROM nq UNION ALL SELECT * FROM tab)
SELECT subject, predicate, object, count(*) AS occurrences FROM merged WHERE subject <> '' GROUP BY ALL
