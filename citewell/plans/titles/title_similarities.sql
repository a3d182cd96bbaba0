WITH titles AS (
    SELECT lang AS corpus, id AS doc, display_name AS title
    FROM works WHERE lang = 'en' AND display_name IS NOT NULL
), weights AS (
    SELECT doc, term, weight FROM @term_weights
)
SELECT a.doc AS id,
       row_number() OVER (PARTITION BY a.doc
                          ORDER BY round(sum(a.weight * b.weight), 6) DESC, b.doc)::INT AS rank,
       b.doc AS related_id, sum(a.weight * b.weight) AS similarity
FROM weights AS a JOIN weights AS b ON a.term = b.term AND a.doc <> b.doc
GROUP BY a.doc, b.doc
