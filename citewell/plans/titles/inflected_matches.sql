-- The works that match each row of the enclosing statement's "phrases" in any inflection, best first.
WITH asked AS (
    WITH texts AS (SELECT DISTINCT phrase AS key, phrase AS text FROM phrases) FROM @word_bases
), held AS (
    WITH texts AS (SELECT id AS key, display_name AS text FROM works) FROM @word_bases
), found AS (
    SELECT DISTINCT asked.key AS phrase, held.key AS id
    FROM asked JOIN held USING (base)
    GROUP BY asked.key, asked.length, held.key, held.position - asked.position
    HAVING count(DISTINCT asked.position) = asked.length
)
SELECT phrase,
       row_number() OVER (PARTITION BY phrase ORDER BY nullif(fwci, 'NaN') DESC NULLS LAST, id)::INT AS rank,
       id, display_name AS title, fwci, count(*) OVER (PARTITION BY phrase) AS matches
FROM found JOIN works USING (id)
