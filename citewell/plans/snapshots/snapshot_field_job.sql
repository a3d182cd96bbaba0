WITH counts AS (
    SELECT execution_date, started_at, primary_topic.field.display_name AS raw_field, count(*) AS count
    FROM (SELECT DISTINCT execution_date, started_at FROM job_runs)
    JOIN works ON indexed_at <= started_at
    WHERE raw_field IS NOT NULL
    GROUP BY ALL
)
SELECT execution_date, translate(raw_field, ' -', '__') AS field,
       (SELECT domain FROM field_domains AS line WHERE line.field = raw_field
        ORDER BY line_no DESC LIMIT 1) AS domain,
       count
FROM counts
QUALIFY row_number() OVER (PARTITION BY execution_date, field
                           ORDER BY started_at, count DESC, raw_field) = 1
