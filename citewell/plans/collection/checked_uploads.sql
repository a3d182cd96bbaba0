WITH newest AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document
    FROM day_files
    WHERE ends_with(file_name, '.json')
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY execution_date, file_name)
), listed AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM newest
)
SELECT execution_date, file_name, file_date, upload_id,
       regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') AS blank,
       CASE WHEN len(list_filter(items, lambda item: coalesce(json_type(item), '') <> 'OBJECT')) = 0
            THEN items END AS items
FROM listed
