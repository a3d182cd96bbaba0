SELECT execution_date, publication_date, count(id) AS works, count(id) = 0 AS skipped
FROM (SELECT DISTINCT execution_date, execution_date - unnest(range(7))::INT AS publication_date
      FROM job_runs)
LEFT JOIN @extract_day_files USING (execution_date, publication_date)
GROUP BY ALL
