SELECT execution_date, details.* EXCLUDE (work_id), ref_cnt_in_source
FROM @leading_ids AS leaders JOIN @work_details AS details ON details.id = leaders.id
QUALIFY row_number() OVER (PARTITION BY execution_date ORDER BY rank) <= 3
