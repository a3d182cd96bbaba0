WITH titles AS (
    SELECT date_trunc('week', publication_date)::DATE AS corpus, id AS doc, display_name AS title
    FROM works WHERE lang = 'en' AND display_name IS NOT NULL AND publication_date IS NOT NULL
), weekly AS (
    SELECT corpus AS week_start, term, count(DISTINCT doc) AS n
    FROM @document_terms WHERE NOT academic GROUP BY ALL
), compared AS (
    SELECT later.week_start, later.term, later.n AS titles, coalesce(earlier.n, 0) AS titles_before,
           (titles + 1) / (titles_before + 1) AS growth
    FROM weekly AS later
    LEFT JOIN weekly AS earlier ON earlier.term = later.term AND earlier.week_start = later.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, titles DESC, term)::INT AS rank,
       term, titles, titles_before, growth
FROM compared WHERE titles >= 2 AND titles > titles_before
QUALIFY rank <= 10
