-- Days and types with an event received from 02:00 of the next day on.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
judged AS (
    SELECT *, received_at < event_date + INTERVAL 26 HOUR AS is_punctual FROM facts WHERE event_date IS NOT NULL
)
SELECT event_date, event_type,
       count(*) FILTER (is_punctual) AS published_events, count(*) AS restated_events,
       count(DISTINCT user_id) FILTER (is_punctual) AS published_users,
       count(DISTINCT user_id) AS restated_users
FROM judged
GROUP BY event_date, event_type
HAVING NOT bool_and(is_punctual)
