-- Loaded statements that fail the regular-expression type test.
WITH loaded AS (
    SELECT file, "offset",
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 1) AS subject,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 2) AS predicate,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 3) AS object
    FROM nt_lines
    WHERE regexp_matches(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$')
)
SELECT subject, predicate, object FROM loaded WHERE NOT regexp_matches(predicate, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
