SELECT * FROM landed_works
QUALIFY record_id = max(record_id) OVER (PARTITION BY execution_date, id)
