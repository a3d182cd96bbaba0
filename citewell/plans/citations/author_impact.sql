WITH entries AS (
    SELECT entry.author.id AS author_id, entry.author.display_name AS name, *
    FROM (SELECT id, nullif(fwci, 'NaN') AS impact, coalesce(cited_by_count, 0) AS cited,
                 authorships[1].author.id AS first_id, unnest(authorships) AS entry FROM works)
    WHERE author_id IS NOT NULL
), names AS (
    SELECT author_id, name FROM entries WHERE name IS NOT NULL GROUP BY author_id, name
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, name) = 1
), authored AS (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY cited DESC) AS place
    FROM (SELECT DISTINCT author_id, id, impact, cited, first_id FROM entries)
)
SELECT author_id, name, count(*) AS works, count(*) FILTER (first_id = author_id) AS first_author_works,
       sum(cited)::BIGINT AS citations, count(*) FILTER (cited >= place) AS h_index,
       first(id ORDER BY impact DESC NULLS LAST, id) AS best_id
FROM authored LEFT JOIN names USING (author_id)
GROUP BY ALL
