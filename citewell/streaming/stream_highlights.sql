SELECT publication_date, coalesce(primary_topic.domain.display_name, 'unknown') AS domain, id,
       display_name AS title, fwci, count(*) OVER (PARTITION BY publication_date, domain) AS candidates
FROM works
WHERE publication_date IS NOT NULL AND nullif(fwci, 'NaN') > 0
QUALIFY row_number() OVER (PARTITION BY publication_date, domain ORDER BY fwci DESC, indexed_at, id) = 1
