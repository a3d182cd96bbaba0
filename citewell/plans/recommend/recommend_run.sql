WITH landed_works AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY execution_date, file_name, position) AS record_id
    FROM @uploaded_records
)
SELECT execution_date, 'highlight' AS table_name, work_url, title, domain_name,
       NULL::VARCHAR AS keyword, NULL::BIGINT AS ref_cnt_in_source
FROM @highlight_job
UNION ALL
SELECT execution_date, 'title_keyword', work_url, title, NULL, keyword, NULL FROM @title_keyword_job
UNION ALL
SELECT execution_date, 'ref_work', id, title, NULL, NULL, ref_cnt_in_source
FROM @referenced_works_job
WHERE execution_date IN (SELECT execution_date FROM @validate_day_files WHERE run_ok)
