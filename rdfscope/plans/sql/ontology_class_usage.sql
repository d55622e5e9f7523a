-- Declared classes with their instances in the dump (exact type test).
WITH loaded AS (
    SELECT file, "offset",
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 1) AS subject,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 2) AS predicate,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 3) AS object
    FROM nt_lines
    WHERE regexp_matches(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$')
),
vocab AS (
    SELECT file, "offset",
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 1) AS subject,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 2) AS predicate,
           regexp_extract(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$', 3) AS object
    FROM ontology_lines
    WHERE regexp_matches(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$')
),
declared AS (SELECT DISTINCT subject AS class FROM vocab
             WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND object = '<http://www.w3.org/2002/07/owl#Class>'),
used AS (SELECT object AS class, count(DISTINCT subject) AS instances, count(*) AS type_statements
         FROM loaded WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' GROUP BY object)
SELECT declared.class, CAST(coalesce(instances, 0) AS BIGINT) AS instances,
       CAST(coalesce(type_statements, 0) AS BIGINT) AS type_statements
FROM declared LEFT JOIN used ON used.class = declared.class
