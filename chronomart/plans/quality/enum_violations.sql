-- Values of the enumerated source columns that are not among their labels.
WITH strays AS (
    SELECT 'user_events' AS table_name, 'event_type' AS column_name, event_type AS bad_value
    FROM user_events WHERE event_type NOT IN ('login', 'sent', 'click', 'purchase')
    UNION ALL
    SELECT 'user_events', 'device', device
    FROM user_events WHERE device NOT IN ('phone', 'desktop', 'tablet', 'watch', 'tv')
    UNION ALL
    SELECT 'game_details', 'start_position', start_position
    FROM game_details WHERE start_position NOT IN ('F', 'C', 'G')
    UNION ALL
    SELECT 'campaigns', 'channel', channel
    FROM campaigns WHERE channel NOT IN ('push', 'email', 'sms', 'in_app')
)
SELECT *, count(*) AS row_count FROM strays GROUP BY ALL
