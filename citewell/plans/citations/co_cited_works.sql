WITH citations AS (SELECT * FROM @citation_pairs)
SELECT a.cited AS id, row_number() OVER (PARTITION BY a.cited ORDER BY count(*) DESC, b.cited)::INT AS rank,
       b.cited AS related_id, count(*) AS co_citations
FROM citations AS a JOIN citations AS b ON a.citing = b.citing AND a.cited <> b.cited
GROUP BY a.cited, b.cited
HAVING count(*) >= 2
QUALIFY rank <= 5
