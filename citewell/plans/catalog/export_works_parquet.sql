SELECT coalesce(year(publication_date), 0)::INT AS publication_year, count(*) AS works,
       count(primary_topic) AS with_topic,
       count(*) FILTER (referenced_works IS NULL) AS null_reference_lists,
       coalesce(sum(len(referenced_works)), 0)::BIGINT AS reference_entries,
       coalesce(sum(len(authorships)), 0)::BIGINT AS author_entries,
       min(id) AS first_id, max(id) AS last_id
FROM works GROUP BY ALL
