SELECT record_id, execution_date, id, publication_date, display_name AS title, doi, fwci
FROM landed_works AS record
WHERE execution_date = (
    SELECT max(run_date) FROM (SELECT DISTINCT execution_date AS run_date FROM landed_works)
    WHERE record.publication_date BETWEEN run_date - 6 AND run_date)
