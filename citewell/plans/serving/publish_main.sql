WITH top AS (
    SELECT * FROM @snapshot_recent_field_job
    QUALIFY row_number() OVER (PARTITION BY execution_date ORDER BY count DESC, field) = 1
)
SELECT execution_date, total,
       coalesce(total - lag(total) OVER (ORDER BY execution_date), 0) AS total_diff,
       physical_sciences, life_sciences, health_sciences, social_sciences, "unknown",
       domain AS top_field_domain, field AS top_field, count AS top_field_count
FROM @snapshot_main_job LEFT JOIN top USING (execution_date)
