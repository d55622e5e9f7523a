-- Per (context, predicate) profile of the loaded quads; a null context is its own group.
WITH parsed AS (
    SELECT unnest(regexp_extract(replace(line, chr(9), ' '),
               '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)(?: +(<[^>]*>|_:[^ ]*[^ .]))? *\. *(?:#.*)?$',
               ['subject', 'predicate', 'object', 'context']))
    FROM nq_lines
),
quads AS (SELECT subject, predicate, object, nullif(context, '') AS context FROM parsed WHERE subject <> '')
SELECT context, predicate, count(DISTINCT subject) AS subjects, count(DISTINCT object) AS objects, count(*) AS triples,
       count(*) FILTER (WHERE object[1] = '_') AS blank_nodes,
       count(*) FILTER (WHERE object[1] = '"') AS literals,
       count(*) FILTER (WHERE object[1] = '<') AS uris
FROM quads GROUP BY context, predicate
