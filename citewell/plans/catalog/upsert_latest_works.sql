SELECT id, display_name AS title, doi, publication_date, fwci,
       primary_topic.domain.display_name AS domain,
       coalesce(len(referenced_works), 0) AS reference_entries,
       min(execution_date) OVER (PARTITION BY id) AS first_seen, execution_date AS last_seen
FROM landed_works
QUALIFY row_number() OVER (PARTITION BY id ORDER BY execution_date DESC, record_id DESC) = 1
