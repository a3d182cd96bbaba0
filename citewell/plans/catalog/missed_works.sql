WITH missed AS (
    SELECT id, publication_date, fwci, indexed_at, max(execution_date) AS last_chance
    FROM works
    JOIN (SELECT DISTINCT execution_date FROM landed_works)
      ON publication_date BETWEEN execution_date - 6 AND execution_date
    WHERE id NOT IN (SELECT id FROM landed_works)
    GROUP BY ALL
)
SELECT id, publication_date, fwci, last_chance,
       CASE WHEN indexed_at > (SELECT min(started_at) FROM job_runs WHERE execution_date = last_chance)
            THEN 'late' ELSE 'lost' END AS reason
FROM missed
