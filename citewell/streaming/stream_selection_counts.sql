SELECT time_bucket(INTERVAL 1 HOUR, selected_at) AS hour_start, answer, count(*) AS presses,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (received_at >= time_bucket(INTERVAL 1 HOUR, selected_at) + INTERVAL 1 HOUR)
           AS late_presses
FROM @valid_presses GROUP BY ALL
