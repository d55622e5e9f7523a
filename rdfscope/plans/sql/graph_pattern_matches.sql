-- What a person and someone they know are both described with, and the known person's names.
WITH triples AS (SELECT DISTINCT subject, predicate, object FROM statements)
SELECT k.subject AS person, k.object AS friend, a.predicate AS relation, a.object AS shared, n.object AS name
FROM triples k
JOIN triples n ON n.subject = k.object AND n.predicate = '<http://vocab.example.net/ont/name>'
JOIN triples a ON a.subject = k.subject
JOIN triples b ON b.subject = k.object AND b.predicate = a.predicate AND b.object = a.object
WHERE k.predicate = '<http://vocab.example.net/ont/knows>'
