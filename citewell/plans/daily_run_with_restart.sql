WITH landed_works AS MATERIALIZED (
    SELECT execution_date, works.*, row_number() OVER (ORDER BY publication_date, works.id) AS record_id
    FROM works
    JOIN (SELECT execution_date, id FROM @extract_day_files) AS batch ON batch.id = works.id
    WHERE execution_date = (SELECT max(execution_date) FROM job_runs)
)
SELECT execution_date, title, url, type, keyword, total, total_diff, top_field
FROM @publish_recommendations JOIN @publish_main USING (execution_date)
