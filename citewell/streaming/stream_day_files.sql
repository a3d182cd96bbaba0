SELECT execution_date, file_name, upload_id, items IS NOT NULL AS readable, count(id) AS records,
       coalesce(sum(len(referenced_works)), 0)::BIGINT AS reference_entries
FROM @checked_uploads LEFT JOIN @uploaded_records USING (execution_date, file_name)
GROUP BY ALL
