-- Every base of every word of the rows (key, text) that the enclosing statement calls "texts".
WITH split AS (
    SELECT key, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT key, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+') AS words FROM texts)
), numbered AS (
    SELECT key, word, (row_number() OVER (PARTITION BY key ORDER BY place))::INT AS position,
           count(*) OVER (PARTITION BY key) AS length
    FROM split
    WHERE word NOT IN (SELECT word FROM stop_words WHERE kind = 'general')
), regular AS (
    SELECT key, position, length, unnest([
        CASE WHEN word LIKE '%s' AND word NOT LIKE '%ss' THEN word[:-2] END,
        CASE WHEN regexp_matches(word, '(s|x|z|o|ch|sh)es$') THEN word[:-3] END,
        CASE WHEN word LIKE '%ies' OR word LIKE '%ied' THEN word[:-4] || 'y' END,
        CASE WHEN word LIKE '%ed' THEN word[:-3] END,
        CASE WHEN word LIKE '%ed' THEN word[:-2] END,
        CASE WHEN word LIKE '%ing' THEN word[:-4] END,
        CASE WHEN word LIKE '%ing' THEN word[:-4] || 'e' END,
        CASE WHEN word LIKE '%ed' AND word[-3] = word[-4] AND word[-3] >= 'a' THEN word[:-4] END,
        CASE WHEN word LIKE '%ing' AND word[-4] = word[-5] AND word[-4] >= 'a' THEN word[:-5] END]) AS base
    FROM numbered
    WHERE word NOT IN (SELECT form FROM word_forms)
)
SELECT key, position, length, word AS base FROM numbered
UNION SELECT key, position, length, base FROM numbered JOIN word_forms ON form = word
UNION SELECT * FROM regular WHERE len(base) >= 3
