WITH runs AS (
    SELECT execution_date, lag(execution_date) OVER (ORDER BY execution_date) AS previous_date
    FROM (SELECT DISTINCT execution_date FROM landed_works)
    QUALIFY previous_date IS NOT NULL
), states AS (
    SELECT execution_date AS landed_on, id, publication_date,
           (display_name, doi, publication_date, primary_topic, referenced_works, fwci) AS state
    FROM @last_read_records
), earlier AS (
    SELECT *, coalesce(publication_date < execution_date - 6, false) AS too_old
    FROM runs JOIN states ON landed_on = previous_date
), later AS (
    SELECT * FROM runs JOIN states ON landed_on = execution_date
)
SELECT execution_date, previous_date,
       count(*) FILTER (earlier.id IS NULL) AS added,
       count(*) FILTER (later.id IS NULL AND too_old) AS aged_out,
       count(*) FILTER (later.id IS NULL AND NOT too_old) AS vanished,
       count(*) FILTER (earlier.id = later.id AND earlier.state IS DISTINCT FROM later.state) AS changed,
       count(*) FILTER (earlier.state IS NOT DISTINCT FROM later.state) AS unchanged
FROM earlier FULL JOIN later USING (execution_date, previous_date, id)
GROUP BY ALL
