-- Distinct directed pairs among statements whose object is not a literal.
SELECT DISTINCT subject, object FROM statements WHERE NOT starts_with(object, '"')
