SELECT cited_id, display_name AS title, count(DISTINCT citing_id) AS citing_works,
       min(execution_date) AS first_seen, max(execution_date) AS last_seen
FROM (SELECT execution_date, id AS citing_id, unnest(referenced_works) AS cited_id FROM landed_works)
JOIN works ON id = cited_id
GROUP BY ALL
