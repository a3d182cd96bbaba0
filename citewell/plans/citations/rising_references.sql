WITH counts AS (
    SELECT * FROM @reference_counts
), gains AS (
    SELECT later.execution_date, later.cited_id, later.citing_works AS citing_now,
           coalesce(earlier.citing_works, 0) AS citing_before, citing_now - citing_before AS gain
    FROM counts AS later
    LEFT JOIN counts AS earlier
      ON earlier.cited_id = later.cited_id AND earlier.execution_date = later.execution_date - 7
    WHERE later.execution_date - 7 IN (SELECT execution_date FROM landed_works)
)
SELECT execution_date,
       row_number() OVER (PARTITION BY execution_date ORDER BY gain DESC, citing_before, cited_id)::INT AS rank,
       cited_id, display_name AS title, citing_now, citing_before, gain
FROM gains JOIN works ON id = cited_id
WHERE gain > 0
QUALIFY rank <= 20
