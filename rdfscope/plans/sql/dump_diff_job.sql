SELECT *, 'added' AS change FROM (SELECT * FROM next_statements EXCEPT SELECT * FROM statements)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM statements EXCEPT SELECT * FROM next_statements)
