-- Each corpus's terms without academic filler, best first. Expects titles(corpus, doc, title).
SELECT corpus, term, df, sum(weight) AS score,
       row_number() OVER (PARTITION BY corpus ORDER BY round(sum(weight), 6) DESC, term)::INT AS rank
FROM @term_weights
WHERE NOT academic
GROUP BY corpus, term, df
