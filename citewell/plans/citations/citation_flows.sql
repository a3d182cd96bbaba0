SELECT coalesce(source.primary_topic.field.display_name, 'unknown') AS citing_field,
       coalesce(target.primary_topic.field.display_name, 'unknown') AS cited_field,
       count(*) AS citations, count(*) / sum(count(*)) OVER (PARTITION BY citing_field) AS share,
       avg(source.publication_date - target.publication_date) AS mean_age_days
FROM @citation_pairs JOIN works AS source ON source.id = citing JOIN works AS target ON target.id = cited
GROUP BY citing_field, cited_field
