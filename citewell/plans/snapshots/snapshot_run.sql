SELECT table_name, execution_date, count(*) AS row_count, sum(works)::BIGINT AS works_counted
FROM (
    SELECT 'meta_main' AS table_name, execution_date, total AS works FROM @snapshot_main_job
    UNION ALL SELECT 'meta_daily', execution_date, total FROM @snapshot_daily_job
    UNION ALL SELECT 'meta_type', execution_date, list_sum([*COLUMNS(* EXCLUDE execution_date)])
              FROM @snapshot_type_job
    UNION ALL SELECT 'meta_field', execution_date, count FROM @snapshot_field_job
    UNION ALL SELECT 'meta_3days_field', execution_date, count FROM @snapshot_recent_field_job
)
GROUP BY ALL
