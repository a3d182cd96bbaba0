SELECT execution_date, count(id) AS total,
       count(*) FILTER (domain = 'Physical_Sciences') AS physical_sciences,
       count(*) FILTER (domain = 'Life_Sciences') AS life_sciences,
       count(*) FILTER (domain = 'Health_Sciences') AS health_sciences,
       count(*) FILTER (domain = 'Social_Sciences') AS social_sciences,
       count(*) FILTER (domain = 'unknown') AS unknown,
       count(*) FILTER (is_oa) AS oa_true
FROM @first_seen_works
GROUP BY ALL
