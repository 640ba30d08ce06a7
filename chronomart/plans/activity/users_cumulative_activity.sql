-- Each user's active dates as of 2024-03-10.
WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND day <= DATE '2024-03-10'
)
SELECT user_id, min(day) AS first_active_date, max(day) AS last_active_date,
       list(day ORDER BY day) AS dates_active, (DATE '2024-03-10' - max(day))::INT AS days_since_active,
       days_since_active = 0 AS is_active, DATE '2024-03-10' AS snapshot_date
FROM active
GROUP BY user_id
