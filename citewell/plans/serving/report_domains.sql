SELECT *, format('{:,}', works) AS works_text
FROM (
    SELECT unnest(['Physical Sciences', 'Life Sciences', 'Health Sciences', 'Social Sciences',
                   'Unknown']) AS domain,
           unnest(range(1, 6))::INT AS position, execution_date,
           unnest([physical_sciences, life_sciences, health_sciences, social_sciences, "unknown"]) AS works
    FROM (SELECT * FROM @snapshot_main_job ORDER BY execution_date DESC LIMIT 1)
)
