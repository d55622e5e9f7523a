-- Lines split at their first two tabs.
SELECT file, "offset",
       regexp_extract(line, '(?s)^([^	]*)	([^	]*)	(.*)$', 1) AS subject,
       regexp_extract(line, '(?s)^([^	]*)	([^	]*)	(.*)$', 2) AS predicate,
       regexp_extract(line, '(?s)^([^	]*)	([^	]*)	(.*)$', 3) AS object
FROM tsv_lines
