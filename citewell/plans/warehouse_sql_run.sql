WITH declared (table_name, position) AS (
    SELECT 'meta_main', row_number() OVER (), * FROM (DESCRIBE FROM @snapshot_main_job)
    UNION ALL SELECT 'meta_daily', row_number() OVER (), * FROM (DESCRIBE FROM @snapshot_daily_job)
    UNION ALL SELECT 'meta_type', row_number() OVER (), * FROM (DESCRIBE FROM @snapshot_type_job)
    UNION ALL SELECT 'meta_field', row_number() OVER (), * FROM (DESCRIBE FROM @snapshot_field_job)
    UNION ALL SELECT 'meta_3days_field', row_number() OVER (), * FROM (DESCRIBE FROM @snapshot_recent_field_job)
    UNION ALL SELECT 'highlight', row_number() OVER (), * FROM (DESCRIBE FROM @highlight_job)
    UNION ALL SELECT 'title_keyword', row_number() OVER (), * FROM (DESCRIBE FROM @title_keyword_job)
    UNION ALL SELECT 'ref_work', row_number() OVER (), * FROM (DESCRIBE FROM @referenced_works_job)
    UNION ALL SELECT 'serving_main', row_number() OVER (), * FROM (DESCRIBE FROM @publish_main)
    UNION ALL SELECT 'serving_type', row_number() OVER (), * FROM (DESCRIBE FROM @publish_types)
    UNION ALL SELECT 'serving_recommendations', row_number() OVER (), * FROM (DESCRIBE FROM @publish_recommendations)
    UNION ALL SELECT 'selection_log', row_number() OVER (), * FROM (DESCRIBE FROM @log_selections)
), records (table_name, record) AS (
    SELECT 'meta_main', to_json(stored) FROM @snapshot_main_job AS stored
    UNION ALL SELECT 'meta_daily', to_json(stored) FROM @snapshot_daily_job AS stored
    UNION ALL SELECT 'meta_type', to_json(stored) FROM @snapshot_type_job AS stored
    UNION ALL SELECT 'meta_field', to_json(stored) FROM @snapshot_field_job AS stored
    UNION ALL SELECT 'meta_3days_field', to_json(stored) FROM @snapshot_recent_field_job AS stored
    UNION ALL SELECT 'highlight', to_json(stored) FROM @highlight_job AS stored
    UNION ALL SELECT 'title_keyword', to_json(stored) FROM @title_keyword_job AS stored
    UNION ALL SELECT 'ref_work', to_json(stored) FROM @referenced_works_job AS stored
    UNION ALL SELECT 'serving_main', to_json(stored) FROM @publish_main AS stored
    UNION ALL SELECT 'serving_type', to_json(stored) FROM @publish_types AS stored
    UNION ALL SELECT 'serving_recommendations', to_json(stored) FROM @publish_recommendations AS stored
    UNION ALL SELECT 'selection_log', to_json(stored) FROM @log_selections AS stored
)
SELECT table_name, column_name, position::INT AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'HUGEINT' THEN 'bigint' ELSE lower(column_type) END
           AS data_type,
       count(record) AS row_count, count(record) - count(record ->> column_name) AS null_count,
       count(DISTINCT record ->> column_name) AS distinct_count
FROM declared LEFT JOIN records USING (table_name)
GROUP BY ALL
