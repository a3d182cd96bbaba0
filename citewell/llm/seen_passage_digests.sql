WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS first_word,
           unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, len(words) - 11)]) AS spelled
    FROM docs
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_word, first_word + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY spelled))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
