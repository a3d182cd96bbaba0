WITH known AS (
    SELECT timezone('UTC', indexed_at)::DATE AS day, is_oa, id,
           coalesce(primary_topic.domain.display_name, 'unknown') AS domain
    FROM works
), calendar AS (
    SELECT domain, unnest(generate_series((SELECT min(day) FROM known), (SELECT max(day) FROM known),
                                          INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT domain FROM known)
), arrivals AS (
    SELECT day, domain, count(id) AS added, count(*) FILTER (is_oa) AS oa_added
    FROM calendar LEFT JOIN known USING (day, domain) GROUP BY ALL
)
SELECT day, domain, added, (sum(added) OVER so_far)::BIGINT AS total,
       (sum(oa_added) OVER so_far)::BIGINT AS oa_total
FROM arrivals
WINDOW so_far AS (PARTITION BY domain ORDER BY day)
