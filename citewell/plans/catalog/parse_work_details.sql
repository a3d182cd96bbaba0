WITH readable AS MATERIALIZED (
    SELECT reply_id, work_url, CASE WHEN json_valid(body) THEN body::JSON END AS work
    FROM detail_replies
    WHERE http_status = 200 AND json_type(work) = 'OBJECT'
), numbers AS (
    SELECT reply_id, 0 AS entry, 'total' AS member, work -> 'cited_by_count' AS value FROM readable
    UNION ALL
    SELECT reply_id, entry, member,
           CASE WHEN member = 'year' AND NOT json_exists(item, 'year') THEN '0'::JSON ELSE item -> member END
    FROM (SELECT reply_id, unnest(work -> '$.counts_by_year[*]') AS item,
                 generate_subscripts(work -> '$.counts_by_year[*]', 1) AS entry FROM readable),
         unnest(['year', 'cited_by_count']) AS members(member)
), entries AS (
    SELECT reply_id, entry, map(list(member), list(
               CASE WHEN json_type(value) = 'DOUBLE' THEN try_cast(trunc(value::DOUBLE) AS BIGINT)
                    WHEN regexp_full_match(value ->> '$', '[+-]?\d+') THEN try_cast(value ->> '$' AS BIGINT)
               END)) AS whole
    FROM numbers GROUP BY ALL
), sums AS (
    SELECT reply_id, max(whole['total']) AS cited_by_count,
           coalesce(sum(whole['cited_by_count']) FILTER (whole['year'] IS NOT NULL), 0)::BIGINT AS citations
    FROM entries GROUP BY ALL
)
SELECT reply_id, work_url, work ->> 'display_name' AS title, work ->> 'doi' AS doi,
       CASE WHEN regexp_full_match(work ->> 'publication_date', '\d{4}-\d\d-\d\d')
            THEN try_cast(work ->> 'publication_date' AS DATE) END AS publication_date,
       work ->> 'type' AS type,
       CASE WHEN lower(work ->> 'is_oa') IN ('true', '1', 'yes') THEN true
            WHEN lower(work ->> 'is_oa') IN ('false', '0', 'no') THEN false END AS is_oa,
       work ->> '$.primary_topic.domain.display_name' AS domain,
       work ->> '$.primary_topic.field.display_name' AS field,
       work ->> '$.primary_topic.subfield.display_name' AS subfield,
       cited_by_count, citations AS citations_past_decade,
       coalesce(array_to_string([name FOR name IN work ->> '$.keywords[*].display_name' IF name <> ''], ', '),
                '') AS keywords,
       CASE WHEN regexp_full_match(work ->> 'fwci', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(work ->> 'fwci' AS DOUBLE) END AS fwci
FROM readable JOIN sums USING (reply_id)
