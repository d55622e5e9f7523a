-- The subject vocabulary.
SELECT DISTINCT subject FROM statements
