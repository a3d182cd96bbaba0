WITH phrases AS MATERIALIZED (
    SELECT DISTINCT trim(regexp_replace(lower(keyword.display_name), '[^a-z0-9]+', ' ', 'g')) AS phrase,
           ' ' || phrase || ' ' AS padded_phrase
    FROM (SELECT unnest(keywords) AS keyword FROM works)
    WHERE phrase <> ''
), titles AS MATERIALIZED (
    SELECT id, display_name AS title, fwci,
           ' ' || regexp_replace(lower(display_name), '[^a-z0-9]+', ' ', 'g') || ' ' AS padded_title
    FROM works
)
SELECT phrase,
       row_number() OVER (PARTITION BY phrase ORDER BY nullif(fwci, 'NaN') DESC NULLS LAST, id)::INT AS rank,
       id, title, fwci, count(*) OVER (PARTITION BY phrase) AS matches
FROM phrases JOIN titles ON contains(padded_title, padded_phrase)
QUALIFY rank <= 10
