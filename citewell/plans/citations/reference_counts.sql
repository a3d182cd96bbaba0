SELECT execution_date, cited_id, count(*) AS mentions, count(DISTINCT id) AS citing_works,
       cited_id IN (SELECT id FROM works) AS resolved
FROM (SELECT execution_date, id, unnest(referenced_works) AS cited_id FROM landed_works)
WHERE cited_id IS NOT NULL
GROUP BY execution_date, cited_id
