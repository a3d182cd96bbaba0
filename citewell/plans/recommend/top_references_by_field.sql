WITH counts AS (
    SELECT execution_date, field, cited_id, count(*) AS mentions
    FROM (SELECT execution_date, primary_topic.field.display_name AS field,
                 unnest(referenced_works) AS cited_id FROM landed_works)
    WHERE field IS NOT NULL
    GROUP BY ALL
)
SELECT execution_date, field,
       row_number() OVER (PARTITION BY execution_date, field ORDER BY mentions DESC, cited_id)::INT AS rank,
       cited_id, mentions, display_name AS title, doi, primary_topic.field.display_name AS cited_field
FROM counts JOIN works ON id = cited_id
QUALIFY rank <= 3
