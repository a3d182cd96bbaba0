SELECT execution_date, primary_topic.field.display_name AS field,
       primary_topic.subfield.display_name AS subfield,
       row_number() OVER (PARTITION BY execution_date, field, subfield
                          ORDER BY fwci DESC, publication_date NULLS LAST, record_id)::INT AS rank,
       id, display_name AS title, publication_date, fwci
FROM @last_read_records
WHERE nullif(fwci, 'NaN') > 0 AND field IS NOT NULL AND subfield IS NOT NULL
QUALIFY rank <= 3
