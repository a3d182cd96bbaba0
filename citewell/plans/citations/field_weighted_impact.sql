WITH members AS (
    SELECT id, year(publication_date) AS published, type, primary_topic.field.display_name AS field,
           primary_topic.subfield.display_name AS subfield,
           coalesce(list_sum([entry.cited_by_count FOR entry IN counts_by_year
                              IF entry.year - year(publication_date) BETWEEN 0 AND 3]), 0)::BIGINT
               AS early_citations
    FROM works
)
SELECT id, early_citations, count(*) OVER cohort AS cohort_size,
       avg(early_citations) OVER cohort AS expected, early_citations / nullif(expected, 0) AS impact
FROM members
WHERE published IS NOT NULL AND type IS NOT NULL AND field IS NOT NULL AND subfield IS NOT NULL
WINDOW cohort AS (PARTITION BY published, type, field, subfield)
