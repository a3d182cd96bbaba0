SELECT year(publication_date)::INT AS publication_year,
       coalesce(primary_topic.domain.display_name, 'unknown') AS domain,
       coalesce(translate(type, ' -', '__'), 'unknown') AS type, count(*) AS works,
       count(*) / sum(count(*)) OVER (PARTITION BY publication_year, domain) AS share,
       count(*) FILTER (is_oa) AS oa_works, avg(is_oa::INT) AS oa_share
FROM works WHERE publication_date IS NOT NULL
GROUP BY 1, 2, 3
