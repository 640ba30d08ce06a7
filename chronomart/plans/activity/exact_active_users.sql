-- The exact counts that the sketches of active users estimate.
WITH active AS (
    SELECT user_id, event_time, unnest([coalesce(device, 'unknown'), 'all']) AS device
    FROM user_events
    WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT grain, date_trunc(grain, event_time)::DATE AS period_start, device, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM active)
GROUP BY ALL
