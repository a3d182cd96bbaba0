WITH per_work AS (
    SELECT id, field, entry.year AS year, sum(entry.cited_by_count)::BIGINT AS received
    FROM (SELECT id, coalesce(primary_topic.field.display_name, 'unknown') AS field,
                 unnest(counts_by_year) AS entry FROM works)
    WHERE entry.year IS NOT NULL AND entry.cited_by_count IS NOT NULL
    GROUP BY ALL
), per_field AS (
    SELECT field, year, sum(received)::BIGINT AS citations, count(*) FILTER (received > 0) AS cited_works,
           first(id ORDER BY received DESC, id) AS top_id, max(received) AS top_citations
    FROM per_work GROUP BY ALL
)
SELECT later.field, later.year, later.citations, later.cited_works,
       later.citations - earlier.citations AS change, later.top_id, later.top_citations
FROM per_field AS later
LEFT JOIN per_field AS earlier ON earlier.field = later.field AND earlier.year = later.year - 1
