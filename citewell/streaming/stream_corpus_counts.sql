SELECT translate(coalesce(primary_topic.domain.display_name, 'unknown'), ' -', '__') AS domain,
       translate(coalesce(primary_topic.field.display_name, 'unknown'), ' -', '__') AS field,
       translate(coalesce(type, 'unknown'), ' -', '__') AS type,
       count(*) AS works, count(*) FILTER (is_oa) AS oa_works, max(indexed_at) AS last_indexed_at
FROM works GROUP BY ALL
