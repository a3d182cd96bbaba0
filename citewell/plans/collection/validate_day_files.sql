WITH expected AS (
    SELECT DISTINCT execution_date, execution_date - unnest(range(7))::INT AS file_date FROM day_files
), days AS (
    SELECT execution_date, file_date, count(file_name) AS files,
           count(*) FILTER (blank) AS empty_files,
           count(*) FILTER (items IS NULL AND NOT blank) AS invalid_files,
           coalesce(sum(len(items)), 0)::BIGINT AS records
    FROM expected LEFT JOIN @checked_uploads USING (execution_date, file_date)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN files = 0 THEN 'missing' WHEN invalid_files > 0 THEN 'invalid'
                   WHEN empty_files > 0 THEN 'empty' ELSE 'ok' END AS status
    FROM days
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY execution_date) AS run_ok FROM judged
