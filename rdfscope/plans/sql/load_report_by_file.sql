-- Lines read, loaded and rejected per dump file.
SELECT file, max(file_time) AS file_time, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE regexp_matches(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$')) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE NOT regexp_matches(replace(line, chr(9), ' '), '(?s)^ *(<[^>]*>|_:[^ ]+) +(<[^>]*>) +(<[^>]*>|_:[^ ]*[^ .]|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?) *\. *(?:#.*)?$')) AS BIGINT) AS rejected
FROM nt_lines GROUP BY file
