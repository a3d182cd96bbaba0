WITH pressed AS (
    SELECT *, day = min(day) OVER (PARTITION BY user_id, answer) AS is_new FROM @valid_presses
), calendar AS (
    SELECT day, unnest(['type', 'field', 'recommend', 'random']) AS answer
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM pressed)
), counts AS (
    SELECT day, answer, count(selection_id) AS presses, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (is_new) AS new_users
    FROM calendar LEFT JOIN pressed USING (day, answer) GROUP BY ALL
)
SELECT *, presses / nullif(sum(presses) OVER (PARTITION BY day), 0) AS share FROM counts
