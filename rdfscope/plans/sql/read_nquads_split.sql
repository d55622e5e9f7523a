-- Lines split at their first three single spaces.
SELECT file, "offset",
       regexp_extract(line, '(?s)^([^ ]*) ([^ ]*) ([^ ]*) (.*)$', 1) AS subject,
       regexp_extract(line, '(?s)^([^ ]*) ([^ ]*) ([^ ]*) (.*)$', 2) AS predicate,
       regexp_extract(line, '(?s)^([^ ]*) ([^ ]*) ([^ ]*) (.*)$', 3) AS object,
       regexp_extract(line, '(?s)^([^ ]*) ([^ ]*) ([^ ]*) (.*)$', 4) AS context
FROM nq_lines
