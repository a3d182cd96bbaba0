WITH texts AS (SELECT id AS key, display_name AS text FROM works)
SELECT base, key AS id, list(position ORDER BY position) AS positions FROM @word_bases GROUP BY ALL
