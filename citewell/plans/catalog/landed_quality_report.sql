WITH runs AS (
    SELECT execution_date, count(*) AS records, count(DISTINCT id) AS distinct_works,
           count(*) FILTER (regexp_full_match(coalesce(display_name, ''), ' *')) AS no_title,
           count(*) FILTER (coalesce(doi, '') = '') AS no_doi,
           count(*) FILTER (primary_topic.domain.display_name IS NULL) AS no_domain,
           count(*) FILTER (nullif(fwci, 'NaN') IS NULL) AS no_fwci,
           count(*) FILTER (coalesce(len(referenced_works), 0) = 0) AS no_references,
           count(*) FILTER ((execution_date - publication_date BETWEEN 0 AND 6) IS NOT TRUE) AS bad_date,
           count(*) FILTER (id NOT IN (SELECT id FROM works)) AS not_in_catalog,
           list(DISTINCT execution_date - publication_date) AS ages
    FROM landed_works GROUP BY execution_date
)
SELECT * EXCLUDE (ages),
       [(execution_date - age)::VARCHAR FOR age IN [6, 5, 4, 3, 2, 1, 0] IF NOT list_contains(ages, age)]
           AS missing_days
FROM runs
