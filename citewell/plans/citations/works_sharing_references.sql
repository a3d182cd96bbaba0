WITH entries AS (
    SELECT id, len(list_distinct(referenced_works)) AS size, unnest(list_distinct(referenced_works)) AS cited
    FROM works
)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared, shared / (a.size + b.size - shared) AS overlap
FROM entries AS a JOIN entries AS b ON a.cited = b.cited AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING shared >= 5 AND overlap >= 0.5
