-- Distinct users per value against distinct users overall, per dimension.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
latest AS (
    SELECT * FROM user_snapshots
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) = 1
),
seen AS (
    SELECT DISTINCT user_id,
           unnest(['device', 'button_shade', 'event_date', 'country']) AS dimension,
           unnest([device, button_shade, event_date::VARCHAR, country]) AS value
    FROM facts LEFT JOIN latest USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT dimension, count(DISTINCT [value]) AS value_count, count(*) AS summed_users,
       count(DISTINCT user_id) AS total_users,
       count(DISTINCT user_id) FILTER (values_held > 1) AS overlapping_users,
       summed_users = total_users AS is_additive
FROM (SELECT *, count(*) OVER (PARTITION BY dimension, user_id) AS values_held FROM seen)
GROUP BY dimension
