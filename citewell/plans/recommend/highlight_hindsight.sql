WITH picks AS (
    SELECT execution_date, domain_id, domain_name, work_url, picked.fwci AS picked_fwci,
           nullif(works.fwci, 'NaN') AS current_fwci
    FROM @highlight_job AS picked LEFT JOIN works ON id = work_url
    WHERE nullif(picked.fwci, 'NaN') > 0
), rivals AS (
    SELECT picks.*, id, fwci, publication_date, id IS NOT NULL AND coalesce(fwci > current_fwci, true) AS is_better,
           EXISTS (FROM landed_works AS landed
                   WHERE landed.id = works.id AND landed.execution_date = picks.execution_date) AS collected
    FROM picks LEFT JOIN works
      ON id <> work_url AND nullif(fwci, 'NaN') > 0
     AND publication_date BETWEEN execution_date - 6 AND execution_date
     AND coalesce(string_split(primary_topic.domain.id, '/')[-1], 'None') = domain_id
     AND coalesce(primary_topic.domain.display_name, '') = domain_name
)
SELECT execution_date, domain_id, domain_name, work_url, picked_fwci, current_fwci, count(id) AS rivals,
       count(*) FILTER (is_better) AS better, count(*) FILTER (is_better AND NOT collected) AS better_uncollected,
       first(id ORDER BY fwci DESC, publication_date, id) FILTER (is_better) AS best_id
FROM rivals GROUP BY ALL
