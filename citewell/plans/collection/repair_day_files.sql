WITH published AS (
    SELECT publication_date AS file_date, count(*) AS works, sum(len(referenced_works)) AS entries
    FROM works GROUP BY ALL
), uploaded AS (
    SELECT execution_date, file_date, count(DISTINCT item ->> 'id') AS ids,
           sum(json_array_length(item -> 'referenced_works')) AS entries
    FROM (SELECT execution_date, file_date, unnest(items) AS item FROM @checked_uploads) GROUP BY ALL
), days AS (
    SELECT execution_date, file_date, validated.status AS status_before,
           CASE WHEN status_before = 'ok' THEN 'kept' WHEN works IS NULL THEN 'skipped' ELSE 'collected' END AS action,
           if(action = 'collected', 'ok', status_before) AS status,
           if(action = 'collected', works, validated.records) AS records,
           coalesce(if(action = 'collected', works, ids), 0) AS distinct_ids,
           coalesce(if(action = 'collected', published.entries, uploaded.entries), 0)::BIGINT AS reference_entries
    FROM @validate_day_files AS validated
    LEFT JOIN published USING (file_date)
    LEFT JOIN uploaded USING (execution_date, file_date)
)
SELECT execution_date, file_date, status_before, action, status,
       bool_and(status = 'ok') OVER (PARTITION BY execution_date) AS run_ok, records, distinct_ids, reference_entries
FROM days
