-- Blank-node objects that never occur as a subject.
SELECT object, CAST(count(*) AS BIGINT) AS in_statements, CAST(count(DISTINCT subject) AS BIGINT) AS in_subjects
FROM statements
WHERE starts_with(object, '_:') AND object NOT IN (SELECT subject FROM statements)
GROUP BY object
