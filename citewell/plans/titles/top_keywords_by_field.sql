WITH titles AS (
    SELECT {field: primary_topic.field.display_name, year: year(publication_date)::INT} AS corpus,
           id AS doc, display_name AS title
    FROM works
    WHERE lang = 'en' AND display_name IS NOT NULL AND publication_date IS NOT NULL
      AND primary_topic.field.display_name IS NOT NULL
)
SELECT corpus.field AS field, corpus.year AS publication_year, rank, term, df, score
FROM @ranked_terms WHERE rank <= 5
