-- Statements whose object is not a literal.
SELECT subject, predicate, object FROM statements WHERE NOT starts_with(object, '"')
