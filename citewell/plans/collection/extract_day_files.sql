SELECT execution_date, id, display_name, doi, publication_date,
       primary_topic.domain.id AS domain_id, primary_topic.domain.display_name AS domain,
       primary_topic.field.display_name AS field, primary_topic.subfield.display_name AS subfield,
       referenced_works, fwci
FROM (SELECT execution_date, max(started_at) AS started_at FROM job_runs GROUP BY ALL)
JOIN works ON publication_date BETWEEN execution_date - 6 AND execution_date
          AND indexed_at <= started_at
