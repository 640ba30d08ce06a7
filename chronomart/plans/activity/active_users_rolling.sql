-- Distinct users in the 1, 7 and 30 days up to each date.
WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND day <= DATE '2024-03-10'
),
calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-10', INTERVAL 1 DAY))::DATE AS activity_date
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       daily_users / nullif(monthly_users, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
