WITH served AS MATERIALIZED (
    SELECT *, to_json([type, title, url])::VARCHAR AS item FROM @publish_recommendations
), missed AS (
    SELECT item, execution_date FROM (SELECT DISTINCT item FROM served), (SELECT DISTINCT execution_date FROM served)
    EXCEPT SELECT item, execution_date FROM served
), resumed AS (
    SELECT *, (SELECT max(execution_date) FROM missed
               WHERE missed.item = served.item AND missed.execution_date < served.execution_date) AS last_missed
    FROM served
)
SELECT own.execution_date, own.type, own.title, own.url, count(*)::INT AS times_shown,
       min(earlier.execution_date) AS first_shown,
       max(earlier.execution_date) FILTER (earlier.execution_date < own.execution_date) AS shown_before,
       count(*) FILTER (own.last_missed IS NULL OR earlier.execution_date > own.last_missed)::INT AS runs_in_a_row
FROM resumed AS own JOIN served AS earlier ON earlier.item = own.item AND earlier.execution_date <= own.execution_date
GROUP BY own.execution_date, own.type, own.title, own.url
