SELECT execution_date, publication_date, count(id) AS total,
       count(*) FILTER (domain = 'Physical_Sciences') AS physical_sciences,
       count(*) FILTER (domain = 'Life_Sciences') AS life_sciences,
       count(*) FILTER (domain = 'Health_Sciences') AS health_sciences,
       count(*) FILTER (domain = 'Social_Sciences') AS social_sciences,
       count(*) FILTER (domain = 'unknown') AS unknown
FROM (SELECT DISTINCT execution_date, execution_date - unnest(range(7))::INT AS publication_date
      FROM job_runs)
LEFT JOIN @first_seen_works USING (execution_date, publication_date)
GROUP BY ALL
