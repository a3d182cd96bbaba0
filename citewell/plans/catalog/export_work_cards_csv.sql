SELECT nullif(id, '') AS work_url,
       nullif(CASE WHEN length(display_name) < 50 THEN display_name
                   ELSE left(display_name, 50) || '...' END, '') AS title,
       nullif(authorships[1].author.display_name, '') AS first_author,
       publication_date, cited_by_count, nullif(type, '') AS type,
       nullif(primary_topic.domain.display_name, '') AS domain,
       nullif(primary_topic.subfield.display_name, '') AS subfield
FROM works
