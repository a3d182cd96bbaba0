SELECT execution_date,
       coalesce(string_split(primary_topic.domain.id, '/')[-1], 'None') AS domain_id,
       coalesce(primary_topic.domain.display_name, '') AS domain_name,
       id AS work_url, string_split(id, '/')[-1] AS work_id, display_name AS title,
       doi, publication_date, fwci
FROM landed_works
QUALIFY row_number() OVER (
    PARTITION BY execution_date, domain_id, domain_name
    ORDER BY nullif(fwci, 'NaN') DESC NULLS LAST, publication_date NULLS LAST, record_id) = 1
