WITH weeks AS (
    SELECT user_id, date_trunc('week', day)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM @valid_presses
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
           unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INT AS weeks_later
    FROM weeks GROUP BY cohort_week
)
SELECT grid.cohort_week, weeks_later, cohort_users, count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention
FROM grid
LEFT JOIN weeks ON weeks.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * weeks_later
GROUP BY grid.cohort_week, weeks_later, cohort_users
