WITH phrases AS (SELECT keyword AS phrase FROM search_keywords)
SELECT search_id, keyword, rank, id, title, fwci, coalesce(matches, 0) AS matches
FROM search_keywords LEFT JOIN @inflected_matches ON phrase = keyword AND rank <= 10
