SELECT execution_date, file_name, position::INT AS position, item ->> 'id' AS id,
       item ->> 'display_name' AS display_name, item ->> 'doi' AS doi,
       CASE WHEN regexp_full_match(item ->> 'publication_date', '\d{4}-\d\d-\d\d')
            THEN try_cast(item ->> 'publication_date' AS DATE) END AS publication_date,
       json_transform(item -> 'primary_topic', '{
           "domain": {"id": "VARCHAR", "display_name": "VARCHAR"},
           "field": {"display_name": "VARCHAR"},
           "subfield": {"display_name": "VARCHAR"}}') AS primary_topic,
       json_transform(item -> 'referenced_works', '["VARCHAR"]') AS referenced_works,
       try_cast(item ->> 'fwci' AS DOUBLE) AS fwci
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM @checked_uploads)
WHERE (item ->> 'id') IS NOT NULL
