WITH lines (report, position, execution_date, label, detail, works, keyword, url) AS (
    SELECT 'main', unnest([1, 2, 3]), execution_date, unnest(['Total', 'Growth', top_field]),
           unnest([NULL, NULL, top_field_domain]), unnest([total, total_diff, top_field_count]), NULL, NULL
    FROM @report_main
    UNION ALL
    SELECT 'field', position, execution_date, domain, NULL, works, NULL, NULL FROM @report_domains
    UNION ALL
    SELECT 'type', position, execution_date, label, share_text, works, NULL, NULL FROM @report_types
    UNION ALL
    SELECT 'recommend',
           row_number() OVER (ORDER BY type = '하이라이트', type = '키워드', title NULLS LAST, url NULLS LAST),
           period_end, type, title, NULL, keyword, url
    FROM @report_recommendations
)
SELECT report, position::INT AS position, execution_date, label, detail, works::BIGINT AS works,
       format('{:,}', works) AS works_text, keyword, url
FROM lines
