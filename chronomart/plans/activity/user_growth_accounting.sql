-- Users per day and state, from a row for every user and day.
WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND day <= DATE '2024-03-10'
),
users AS (
    SELECT user_id, min(day) AS first_day, list(day) AS days FROM active GROUP BY user_id
),
user_days AS (
    SELECT *, unnest(generate_series(first_day, DATE '2024-03-10', INTERVAL 1 DAY))::DATE AS activity_date
    FROM users
)
SELECT activity_date,
       CASE WHEN activity_date = first_day THEN 'new'
            WHEN list_has_all(days, [activity_date - 1, activity_date]) THEN 'retained'
            WHEN list_contains(days, activity_date) THEN 'resurrected'
            WHEN list_contains(days, activity_date - 1) THEN 'churned'
            ELSE 'stale' END AS state,
       count(*) AS user_count
FROM user_days
GROUP BY ALL
