-- Statements that use undeclared terms or the wrong kind of object.
WITH dump AS (
    SELECT file, "offset", unnest(regexp_extract(replace(line, chr(9), ' '),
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
declared AS (SELECT subject AS term, object AS kind FROM vocabulary WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'),
classes AS (SELECT term FROM declared WHERE kind = '<http://www.w3.org/2002/07/owl#Class>'),
datatype AS (SELECT term FROM declared WHERE kind = '<http://www.w3.org/2002/07/owl#DatatypeProperty>'),
resource AS (SELECT term FROM declared WHERE kind = '<http://www.w3.org/2002/07/owl#ObjectProperty>'),
checked AS (
    SELECT *, CASE
        WHEN predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' THEN CASE WHEN object NOT IN (FROM classes) THEN 'undeclared_class' END
        WHEN predicate IN (FROM datatype) AND predicate IN (FROM resource) THEN NULL
        WHEN predicate IN (FROM datatype) THEN CASE WHEN object[1] <> '"' THEN 'literal_expected' END
        WHEN predicate IN (FROM resource) THEN CASE WHEN object[1] = '"' THEN 'resource_expected' END
        ELSE 'undeclared_property' END AS problem
    FROM dump WHERE subject <> ''
)
SELECT file, "offset", subject, predicate, object, problem FROM checked WHERE problem IS NOT NULL
