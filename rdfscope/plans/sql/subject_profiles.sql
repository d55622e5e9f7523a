-- Per subject: sorted distinct types (type test ignoring case) and other predicates.
SELECT subject,
       coalesce(list_sort(list(DISTINCT object) FILTER (WHERE lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'))), CAST([] AS VARCHAR[])) AS types,
       coalesce(list_sort(list(DISTINCT predicate) FILTER (WHERE NOT lower(predicate) = lower('<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'))), CAST([] AS VARCHAR[])) AS predicates
FROM statements GROUP BY subject
