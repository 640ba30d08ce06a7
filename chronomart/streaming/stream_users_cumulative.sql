-- Each user's active dates, and first and last activity.
SELECT user_id, list_sort(list(DISTINCT event_time::DATE)) AS dates_active,
       count(DISTINCT event_time::DATE)::INT AS active_days,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM user_events
WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
