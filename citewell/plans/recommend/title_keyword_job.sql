WITH chosen AS (
    SELECT execution_date, term AS keyword
    FROM @top_title_keywords
    WHERE rank <= 5
    QUALIFY rank = CASE WHEN count(*) OVER (PARTITION BY execution_date) >= 4 THEN 2 ELSE 1 END
), candidates AS (
    SELECT *, row_number() OVER (PARTITION BY execution_date
                                 ORDER BY nullif(fwci, 'NaN') DESC NULLS LAST, id) AS place
    FROM chosen
    JOIN works ON contains(' ' || regexp_replace(lower(display_name), '[^a-z0-9]+', ' ', 'g') || ' ',
                           ' ' || keyword || ' ')
    QUALIFY place <= 10
)
SELECT execution_date, keyword, id AS work_url, string_split(id, '/')[-1] AS work_id,
       display_name AS title, doi, publication_date, primary_topic.domain.id AS domain_id,
       primary_topic.domain.display_name AS domain_name
FROM candidates
QUALIFY place = [1, 1, 3, 1, 5, 5, 5, 2, 2, 10][count(*) OVER (PARTITION BY execution_date)]
