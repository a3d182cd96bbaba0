SELECT * FROM @title_similarities
WHERE rank <= 5
  AND id IN (SELECT id FROM landed_works
             WHERE execution_date = (SELECT max(execution_date) FROM landed_works))
