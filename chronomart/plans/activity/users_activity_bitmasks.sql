-- Each user's active days of a month as a sum of powers of two.
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month_start, day(event_time) AS day
    FROM user_events
    WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND event_time IS NOT NULL
),
runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY user_id, month_start ORDER BY day) AS run FROM active
)
SELECT user_id, month_start, sum(2 ** (day - 1))::INT AS day_mask, count(*)::INT AS active_days,
       count(DISTINCT run)::INT AS streaks
FROM runs
GROUP BY user_id, month_start
