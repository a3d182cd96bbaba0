-- The works that each run date's earliest start sees; a row of nulls if there are none.
SELECT execution_date, id, publication_date, is_oa, translate(type, ' -', '__') AS kind,
       CASE WHEN id IS NOT NULL
            THEN translate(coalesce(primary_topic.domain.display_name, 'unknown'), ' -', '__') END AS domain
FROM (SELECT execution_date, min(started_at) AS started_at FROM job_runs GROUP BY ALL)
LEFT JOIN works ON indexed_at <= started_at
