WITH phrases AS (
    SELECT trim(regexp_replace(lower(keyword.display_name), '[^a-z0-9]+', ' ', 'g')) AS phrase
    FROM (SELECT unnest(keywords) AS keyword FROM works)
)
SELECT * FROM @inflected_matches WHERE rank <= 10
