SELECT execution_date, title, work_url AS url, '하이라이트' AS type, NULL::VARCHAR AS keyword
FROM @highlight_job WHERE nullif(fwci, 'NaN') > 0
UNION SELECT execution_date, title, doi, '키워드', keyword FROM @title_keyword_job
UNION SELECT execution_date, title, doi, '인용논문', NULL FROM @referenced_works_job
