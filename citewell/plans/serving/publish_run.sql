WITH listed AS (
    SELECT execution_date, count(*) AS n FROM @publish_recommendations GROUP BY ALL
), typed AS (
    SELECT execution_date, list_sum([*COLUMNS(* EXCLUDE execution_date)])::BIGINT AS typed_works
    FROM @publish_types
), published AS (
    SELECT execution_date, total, total_diff, top_field, typed_works, coalesce(n, 0) AS recommendations
    FROM @publish_main JOIN typed USING (execution_date) LEFT JOIN listed USING (execution_date)
    WHERE execution_date IN (SELECT execution_date FROM landed_works)
)
SELECT execution_date, CASE WHEN total IS NULL THEN 'waiting' ELSE 'published' END AS status,
       total, total_diff, top_field, typed_works, recommendations
FROM (SELECT execution_date FROM job_runs UNION SELECT execution_date FROM landed_works)
LEFT JOIN published USING (execution_date)
