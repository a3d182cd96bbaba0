SELECT *, (sum(count) OVER (PARTITION BY execution_date, domain))::BIGINT AS domain_count,
       count / domain_count AS share,
       row_number() OVER (PARTITION BY execution_date, domain ORDER BY count DESC, field)::INT AS rank
FROM @snapshot_field_job
