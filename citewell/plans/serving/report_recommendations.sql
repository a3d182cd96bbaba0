SELECT execution_date - 6 AS period_start, execution_date AS period_end, type, keyword, title, url
FROM @publish_recommendations
QUALIFY execution_date = max(execution_date) OVER ()
