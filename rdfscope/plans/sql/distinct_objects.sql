-- The object vocabulary.
SELECT DISTINCT object FROM statements
