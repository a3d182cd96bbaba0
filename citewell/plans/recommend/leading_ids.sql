WITH entries AS (
    SELECT execution_date, record_id, unnest(referenced_works) AS cited_id,
           generate_subscripts(referenced_works, 1) AS entry
    FROM landed_works
)
SELECT execution_date, cited_id AS id,
       row_number() OVER (PARTITION BY execution_date
                          ORDER BY count(*) DESC, min((record_id, entry)))::INTEGER AS rank,
       count(*) AS ref_cnt_in_source
FROM entries WHERE cited_id IS NOT NULL
GROUP BY execution_date, cited_id
QUALIFY rank <= 10
