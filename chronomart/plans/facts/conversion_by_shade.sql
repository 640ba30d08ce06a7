-- Users who clicked a shade, and those of them who bought later.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
exposures AS (
    SELECT user_id, button_shade, min(event_time) AS exposed_at
    FROM facts
    WHERE event_type = 'click' AND user_id IS NOT NULL AND event_time IS NOT NULL AND button_shade IS NOT NULL
    GROUP BY ALL
)
SELECT exposures.button_shade, count(DISTINCT exposures.user_id) AS exposed_users,
       count(DISTINCT purchase.user_id) AS converted_users,
       converted_users / exposed_users AS conversion_rate
FROM exposures
LEFT JOIN (FROM facts WHERE event_type = 'purchase') AS purchase
  ON purchase.user_id = exposures.user_id AND purchase.event_time > exposed_at
GROUP BY exposures.button_shade
