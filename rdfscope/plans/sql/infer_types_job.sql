-- Classes of each subject: stated, by domain of a predicate, or a superclass of either.
WITH RECURSIVE dump AS (
    SELECT unnest(regexp_extract(replace(line, chr(9), ' '),
               '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$',
               ['subject', 'predicate', 'object']))
    FROM nt_lines
),
vocabulary AS (
    SELECT unnest(regexp_extract(replace(line, chr(9), ' '),
               '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$',
               ['subject', 'predicate', 'object']))
    FROM ontology_lines
),
direct AS (
    SELECT subject, object AS class FROM dump WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
    UNION
    SELECT dump.subject, vocabulary.object FROM dump JOIN vocabulary ON vocabulary.subject = dump.predicate
    WHERE vocabulary.predicate = '<http://www.w3.org/2000/01/rdf-schema#domain>'
),
types AS (
    SELECT subject, class FROM direct
    UNION
    SELECT types.subject, vocabulary.object FROM types JOIN vocabulary ON vocabulary.subject = types.class
    WHERE vocabulary.predicate = '<http://www.w3.org/2000/01/rdf-schema#subClassOf>'
)
SELECT subject, class,
       (subject, class) IN (SELECT (subject, object) FROM dump WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>') AS stated
FROM types
