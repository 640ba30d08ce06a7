-- The cube over day, type, device and channel.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT grouping(event_date, event_type, device, channel)::INT AS rolled_up,
       event_date, event_type, device, channel, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM facts LEFT JOIN campaigns USING (campaign_id)
GROUP BY CUBE (event_date, event_type, device, channel)
HAVING count(*) > 0
