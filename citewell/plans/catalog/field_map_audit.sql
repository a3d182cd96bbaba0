WITH topics AS (
    SELECT primary_topic.field.display_name AS field, primary_topic.domain.display_name AS domain FROM works
), audited AS (
    SELECT name AS field,
           (SELECT count(*) FROM topics WHERE field = name) AS works,
           (SELECT count(*) FROM field_domains WHERE field = name) AS map_lines,
           (SELECT domain FROM field_domains WHERE field = name ORDER BY line_no DESC LIMIT 1) AS mapped_domain,
           (SELECT domain FROM topics WHERE field = name AND domain IS NOT NULL
            GROUP BY domain ORDER BY count(*) DESC, domain LIMIT 1) AS catalog_domain
    FROM (SELECT field AS name FROM topics UNION SELECT field FROM field_domains)
    WHERE name IS NOT NULL
)
SELECT *, CASE WHEN works = 0 THEN 'unused' WHEN mapped_domain IS NULL THEN 'unmapped'
               WHEN catalog_domain <> mapped_domain THEN 'conflict' ELSE 'ok' END AS status
FROM audited
