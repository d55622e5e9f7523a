-- Links in both directions; statements without an IRI object keep their subject with a null partner.
SELECT subject AS src, object AS dst FROM statements WHERE starts_with(object, '<')
UNION ALL
SELECT object AS src, subject AS dst FROM statements WHERE starts_with(object, '<')
UNION ALL
SELECT subject AS src, CAST(NULL AS VARCHAR) AS dst FROM statements WHERE NOT starts_with(object, '<')
