-- Every appearance of a term. Expects titles(corpus, doc, title).
WITH split AS (
    SELECT corpus, doc, regexp_extract_all(lower(title), '[a-z0-9]{2,}') AS words FROM titles
), tokens AS (
    SELECT corpus, doc, word, lead(word) OVER next AS second, lead(word, 2) OVER next AS third
    FROM (SELECT corpus, doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WHERE word NOT IN (SELECT word FROM stop_words WHERE kind = 'general')
    WINDOW next AS (PARTITION BY corpus, doc ORDER BY place)
)
SELECT *, list_has_any(string_split(term, ' '), coalesce(
              (SELECT list(word) FROM stop_words WHERE kind = 'academic'), [])) AS academic
FROM (SELECT corpus, doc, unnest([word || ' ' || second, word || ' ' || second || ' ' || third]) AS term
      FROM tokens)
WHERE term IS NOT NULL
