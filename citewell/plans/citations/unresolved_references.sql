SELECT cited_id, count(DISTINCT id) AS citing_works, max(publication_date) AS last_cited,
       (SELECT count(*) FROM detail_replies WHERE work_url = cited_id) AS lookups,
       (SELECT http_status FROM detail_replies WHERE work_url = cited_id
        ORDER BY fetched_at DESC, reply_id DESC LIMIT 1) AS last_status
FROM (SELECT id, publication_date, unnest(referenced_works) AS cited_id FROM works)
WHERE cited_id NOT IN (SELECT id FROM works)
GROUP BY cited_id
