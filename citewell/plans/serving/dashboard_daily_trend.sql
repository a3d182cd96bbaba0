SELECT publication_date, execution_date AS last_execution_date, count(*) OVER day AS snapshots,
       total, physical_sciences, life_sciences, health_sciences, social_sciences, "unknown",
       arg_min(total, execution_date) OVER day AS first_total, total - first_total AS late_added
FROM @snapshot_daily_job
WINDOW day AS (PARTITION BY publication_date)
QUALIFY execution_date = max(execution_date) OVER day
