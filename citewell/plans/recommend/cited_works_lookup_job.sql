WITH parsed AS MATERIALIZED (
    FROM @parse_work_details
), newest AS (
    SELECT work_url AS id, reply_id FROM detail_replies
    WHERE http_status = 404 OR reply_id IN (SELECT reply_id FROM parsed)
    QUALIFY row_number() OVER (PARTITION BY work_url ORDER BY fetched_at DESC, reply_id DESC) = 1
), details AS (
    SELECT * EXCLUDE (work_url, cited_by_count) FROM newest JOIN parsed USING (reply_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (work_id) FROM @work_details ANTI JOIN newest USING (id)
)
SELECT * FROM @leading_ids JOIN details USING (id)
QUALIFY row_number() OVER (PARTITION BY execution_date ORDER BY rank) <= 3
