-- Daily totals: all events of the reloaded days, and the early arrivals of the others.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT event_date, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM facts
WHERE event_date BETWEEN DATE '2024-02-12' AND DATE '2024-03-10'
   OR (event_date IS NOT NULL AND received_at < TIMESTAMP '2024-02-15')
GROUP BY event_date
