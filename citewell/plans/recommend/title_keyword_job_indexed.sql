WITH phrases AS MATERIALIZED (
    SELECT execution_date, term AS phrase
    FROM @top_title_keywords
    WHERE rank <= 5
    QUALIFY rank = CASE WHEN count(*) OVER (PARTITION BY execution_date) >= 4 THEN 2 ELSE 1 END
)
SELECT execution_date, phrase AS keyword, id AS work_url, string_split(id, '/')[-1] AS work_id,
       title, doi, publication_date, primary_topic.domain.id AS domain_id,
       primary_topic.domain.display_name AS domain_name
FROM phrases JOIN @inflected_matches USING (phrase) JOIN works USING (id)
WHERE rank = [1, 1, 3, 1, 5, 5, 5, 2, 2, 10][least(matches, 10)]
