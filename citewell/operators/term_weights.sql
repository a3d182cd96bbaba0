-- Each document's kept terms with their scaled weights. Expects titles(corpus, doc, title).
WITH counted AS (
    SELECT corpus, doc, term, academic, count(*) AS tf, count(*) OVER (PARTITION BY corpus, term) AS df
    FROM @document_terms
    GROUP BY corpus, doc, term, academic
), kept AS (
    SELECT *, ln((1 + n) / (1 + df)) + 1 AS idf
    FROM counted JOIN (SELECT corpus, count(*) AS n FROM titles GROUP BY ALL) USING (corpus)
    WHERE df BETWEEN 2 AND n / 2
)
SELECT *, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY corpus, doc)) AS weight FROM kept
