WITH paused AS (
    SELECT *, selected_at - lag(selected_at) OVER in_order > INTERVAL 30 MINUTE AS opens
    FROM @valid_presses WINDOW in_order AS (PARTITION BY user_id ORDER BY selected_at, selection_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY selected_at, selection_id) AS visit
    FROM paused
)
SELECT user_id, min(selected_at) AS started_at, max(selected_at) AS ended_at, count(*) AS presses,
       first(answer ORDER BY selected_at, selection_id) AS first_answer,
       last(answer ORDER BY selected_at, selection_id) AS last_answer
FROM numbered GROUP BY user_id, visit
