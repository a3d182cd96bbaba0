SELECT execution_date, total, total_diff, top_field_domain, top_field, top_field_count,
       format('{:,}', total) AS total_text, format('{:,}', total_diff) AS total_diff_text,
       format('{:,}', top_field_count) AS top_field_count_text
FROM @publish_main
ORDER BY execution_date DESC LIMIT 1
