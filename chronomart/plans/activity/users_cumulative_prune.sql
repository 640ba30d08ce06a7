-- The users of 2024-03-10 who are neither deleted nor idle for over 30 days.
WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND day <= DATE '2024-03-10'
)
SELECT user_id, list(day ORDER BY day) AS dates_active,
       (DATE '2024-03-10' - max(day))::INT AS days_since_active
FROM active ANTI JOIN (FROM user_deletions WHERE requested_at < TIMESTAMP '2024-03-11') USING (user_id)
GROUP BY user_id
HAVING days_since_active <= 30
