SELECT record_id, execution_date, id, publication_date, display_name AS title, doi, fwci
FROM landed_works
QUALIFY publication_date IS NULL
     OR row_number() OVER (PARTITION BY id, publication_date ORDER BY execution_date, record_id) = 1
