WITH runs AS (
    SELECT execution_date, execution_date IN (SELECT execution_date FROM job_runs) AS counted,
           execution_date IN (SELECT execution_date FROM job_runs SEMI JOIN landed_works USING (execution_date)) AS ready
    FROM (SELECT execution_date FROM job_runs UNION SELECT execution_date FROM landed_works)
), served AS MATERIALIZED (
    FROM @publish_recommendations
), due AS MATERIALIZED (
    FROM served WHERE type <> '인용논문'
    UNION SELECT execution_date, title, doi, '인용논문', NULL FROM @cited_works_lookup_job
), listed AS (
    SELECT execution_date, 'served' AS side FROM served
    UNION ALL SELECT execution_date, 'added' FROM (FROM due EXCEPT FROM served)
    UNION ALL SELECT execution_date, 'withdrawn' FROM (FROM served EXCEPT FROM due)
), totals AS (
    SELECT 'serving_recommendations' AS table_name, execution_date, ready,
           count(*) FILTER (ready AND side = 'served') AS served_rows,
           count(*) FILTER (ready AND side = 'added') AS rows_to_add,
           count(*) FILTER (ready AND side = 'withdrawn') AS rows_to_withdraw
    FROM runs LEFT JOIN listed USING (execution_date) GROUP BY ALL
    UNION ALL
    SELECT unnest(['serving_main', 'serving_type']), execution_date, ready,
           (counted AND EXISTS (FROM runs WHERE ready))::BIGINT, 0, 0
    FROM runs
)
SELECT * EXCLUDE (ready),
       CASE WHEN rows_to_add + rows_to_withdraw = 0 THEN if(ready, 'current', 'waiting')
            WHEN served_rows = 0 THEN 'unpublished' ELSE 'stale' END AS status
FROM totals
