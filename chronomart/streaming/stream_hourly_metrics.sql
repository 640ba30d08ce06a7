-- Events and amounts per hour and type.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS event_count,
       coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM facts
WHERE event_time IS NOT NULL
GROUP BY ALL
