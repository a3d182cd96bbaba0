SELECT publication_month, domain, len(lags) AS works,
       lags[(works + 1) // 2] AS median_days, lags[(9 * works + 9) // 10] AS p90_days,
       lags[-1] AS max_days, len([days FOR days IN lags IF days <= 6]) / works AS share_in_time
FROM (
    SELECT date_trunc('month', publication_date)::DATE AS publication_month,
           coalesce(primary_topic.domain.display_name, 'unknown') AS domain,
           list_sort(list((timezone('UTC', indexed_at)::DATE - publication_date)::INT)) AS lags
    FROM works WHERE publication_date IS NOT NULL GROUP BY ALL
)
