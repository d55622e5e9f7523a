-- Statements and distinct terms per graph of the loaded N-Quads dump.
WITH quads AS (
    SELECT regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$', 1) AS subject,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$', 2) AS predicate,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$', 3) AS object,
           nullif(regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$', 4), '') AS context
    FROM nq_lines
    WHERE regexp_matches(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$')
)
SELECT context, CAST(count(*) AS BIGINT) AS statements,
       CAST(count(DISTINCT (subject, predicate, object)) AS BIGINT) AS distinct_statements,
       CAST(count(DISTINCT subject) AS BIGINT) AS subjects,
       CAST(count(DISTINCT predicate) AS BIGINT) AS predicates,
       CAST(count(DISTINCT object) AS BIGINT) AS objects
FROM quads GROUP BY context
