-- Each user's events and revenue on every day of each month in which the user has an event.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
daily AS (
    SELECT user_id, event_date, count(*) AS events,
           sum(amount_cents) FILTER (event_type = 'purchase')::BIGINT AS revenue
    FROM facts
    WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-10'
    GROUP BY ALL
),
calendar AS (
    SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS event_date
    FROM (SELECT DISTINCT user_id, date_trunc('month', event_date)::DATE AS month_start FROM daily)
)
SELECT user_id, month_start, list(coalesce(events, 0) ORDER BY event_date) AS daily_events,
       list(coalesce(revenue, 0) ORDER BY event_date) AS daily_revenue_cents
FROM calendar LEFT JOIN daily USING (user_id, event_date)
GROUP BY ALL
