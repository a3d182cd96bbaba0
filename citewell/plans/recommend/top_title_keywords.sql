WITH titles AS (
    SELECT execution_date AS corpus, record_id AS doc, display_name AS title
    FROM landed_works
    WHERE display_name IS NOT NULL AND id IN (SELECT id FROM works WHERE lang = 'en')
)
SELECT corpus AS execution_date, rank, term, df, score FROM @ranked_terms WHERE rank <= 20
