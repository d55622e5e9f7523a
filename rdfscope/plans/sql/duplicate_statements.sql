-- Loaded statements occurring at least twice.
WITH loaded AS (
    SELECT file, "offset",
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 1) AS subject,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 2) AS predicate,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 3) AS object
    FROM nt_lines
    WHERE regexp_matches(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$')
)
SELECT subject, predicate, object, CAST(count(*) AS BIGINT) AS occurrences
FROM loaded GROUP BY subject, predicate, object HAVING count(*) > 1
