SELECT execution_date, file_name, position, id, display_name, doi, publication_date,
       primary_topic.domain.id AS domain_id, primary_topic.domain.display_name AS domain,
       primary_topic.field.display_name AS field, primary_topic.subfield.display_name AS subfield,
       referenced_works, fwci
FROM @uploaded_records
