SELECT execution_date, file_name,
       CASE WHEN blank THEN 'empty file' WHEN items IS NULL THEN 'invalid file'
            ELSE 'record without id' END AS reason,
       coalesce(len(list_filter(items, lambda item: (item ->> 'id') IS NULL)), 0) AS records
FROM @checked_uploads
WHERE items IS NULL OR records > 0
