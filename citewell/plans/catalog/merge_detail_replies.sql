WITH decisive AS (
    SELECT work_url AS id, http_status, fetched_at,
           (CASE WHEN json_valid(body) THEN body END) ->> '$.cited_by_count' AS digits
    FROM detail_replies
    WHERE http_status = 404 OR http_status = 200 AND regexp_full_match(digits, '\d{1,18}')
    QUALIFY row_number() OVER (PARTITION BY work_url ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT id, coalesce(try_cast(digits AS BIGINT), cited_by_count) AS cited_by_count,
       CASE WHEN works.id IS NULL THEN 'inserted' WHEN http_status = 200 THEN 'updated'
            ELSE 'kept' END AS origin,
       fetched_at AS refreshed_at
FROM works FULL JOIN decisive USING (id)
WHERE http_status IS DISTINCT FROM 404
