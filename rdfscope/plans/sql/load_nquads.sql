-- Lines that are one N-Quads statement with an optional graph term.
WITH quads AS (
    SELECT regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$', 1) AS subject,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$', 2) AS predicate,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$', 3) AS object,
           nullif(regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$', 4), '') AS context
    FROM nq_lines
    WHERE regexp_matches(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$')
)
SELECT subject, predicate, object, context FROM quads
