WITH parsed AS MATERIALIZED (
    FROM @parse_work_details
), newest AS (
    SELECT work_url AS id, reply_id FROM detail_replies
    WHERE http_status = 404 OR reply_id IN (SELECT reply_id FROM parsed)
    QUALIFY row_number() OVER (PARTITION BY work_url ORDER BY fetched_at DESC, reply_id DESC) = 1
), texts AS (
    SELECT id AS key, title AS text FROM newest JOIN parsed USING (reply_id)
    UNION ALL
    SELECT id, display_name FROM works ANTI JOIN newest USING (id)
)
SELECT base, key AS id, list(position ORDER BY position) AS positions FROM @word_bases GROUP BY ALL
