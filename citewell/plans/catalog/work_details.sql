SELECT id, string_split(id, '/')[-1] AS work_id, display_name AS title, doi, publication_date, type,
       is_oa, primary_topic.domain.display_name AS domain, primary_topic.field.display_name AS field,
       primary_topic.subfield.display_name AS subfield,
       coalesce(list_sum([entry.cited_by_count FOR entry IN counts_by_year IF entry.year IS NOT NULL]),
                0)::BIGINT AS citations_past_decade,
       coalesce(array_to_string([word.display_name FOR word IN keywords IF word.display_name <> ''], ', '),
                '') AS keywords,
       fwci
FROM works
