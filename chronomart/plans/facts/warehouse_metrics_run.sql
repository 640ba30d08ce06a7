-- Users, buyers and revenue by country and phone system on 2024-03-10.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
latest AS (
    SELECT * FROM user_snapshots
    WHERE snapshot_date <= DATE '2024-03-10'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) = 1
),
purchases AS (
    SELECT * FROM facts
    WHERE event_type = 'purchase' AND event_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-10'
)
SELECT (grouping(country) + grouping(phone_os))::INT AS level, country, phone_os,
       count(DISTINCT latest.user_id) AS user_count, count(DISTINCT purchases.user_id) AS buyer_count,
       count(event_id) AS purchase_count, coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents,
       revenue_cents / user_count AS cents_per_user
FROM latest LEFT JOIN purchases ON purchases.user_id = latest.user_id
GROUP BY ROLLUP (country, phone_os)
HAVING count(*) > 0
