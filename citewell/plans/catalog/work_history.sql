WITH states AS (
    SELECT id, execution_date, display_name AS title, publication_date,
           primary_topic.domain.display_name AS domain, fwci
    FROM @last_read_records
), marked AS (
    SELECT *, (title, publication_date, domain, fwci) IS DISTINCT FROM
              lag((title, publication_date, domain, fwci)) OVER (PARTITION BY id ORDER BY execution_date)
              AS changed
    FROM states
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY id ORDER BY execution_date))::INT AS version FROM marked
)
SELECT id, version, title, publication_date, domain, fwci, min(execution_date) AS valid_from,
       lead(min(execution_date)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS runs_seen
FROM numbered
GROUP BY id, version, title, publication_date, domain, fwci
