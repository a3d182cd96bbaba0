WITH asked AS (
    SELECT word, count(DISTINCT search_id) AS searches
    FROM (
        SELECT search_id, unnest(regexp_extract_all(lower(replace(keyword, 'İ', 'i ')), '[a-z0-9]+')) AS word
        FROM search_keywords
    )
    WHERE word NOT IN (SELECT word FROM stop_words WHERE kind = 'general')
    GROUP BY word
), own AS (
    WITH texts AS (SELECT word AS key, word AS text FROM asked) SELECT key AS word, base FROM @word_bases
), held AS (
    WITH texts AS (SELECT id AS key, display_name AS text FROM works) SELECT DISTINCT key AS id, base FROM @word_bases
), found AS (
    SELECT word, count(DISTINCT id) AS works FROM own LEFT JOIN held USING (base) GROUP BY word
), alike AS (
    SELECT word, base, letters, count(*) AS holders
    FROM found, range(4, 13) AS lengths (letters), held
    WHERE works = 0 AND letters <= len(word) AND left(word, letters) = left(base, letters)
    GROUP BY ALL
), suggested AS (
    SELECT word, first(base ORDER BY letters DESC, holders DESC, base) AS suggested_base FROM alike GROUP BY word
)
SELECT word, searches, works, word IN (SELECT form FROM word_forms) AS is_listed, suggested_base
FROM asked JOIN found USING (word) LEFT JOIN suggested USING (word)
