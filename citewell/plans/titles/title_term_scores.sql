WITH titles AS (
    SELECT lang AS corpus, id AS doc, display_name AS title
    FROM works WHERE lang = 'en' AND display_name IS NOT NULL
)
SELECT term, df, sum(tf)::BIGINT AS occurrences, idf, sum(weight) AS score, academic
FROM @term_weights GROUP BY ALL
