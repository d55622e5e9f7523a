-- The statements' triples, unchanged by a write and read of tab-separated text.
SELECT subject, predicate, object FROM statements
