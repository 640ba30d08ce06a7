-- Campaign metrics of February 2024.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT campaign_id,
       count(*) FILTER (event_type = 'sent') AS sent_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(amount_cents) FILTER (event_type = 'purchase'), 0)::BIGINT AS revenue_cents
FROM facts
WHERE event_time >= TIMESTAMP '2024-02-01' AND event_time < TIMESTAMP '2024-03-01'
GROUP BY campaign_id
