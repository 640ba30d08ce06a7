-- Active users per weekly cohort and week since.
WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND day <= DATE '2024-03-10'
),
users AS (
    SELECT date_trunc('week', min(day))::DATE AS cohort_week, list(date_trunc('week', day)::DATE) AS weeks
    FROM active
    GROUP BY user_id
)
SELECT cohort_week, n::INT AS week_number, count(*) AS cohort_size,
       count(*) FILTER (list_contains(weeks, cohort_week + 7 * n::INT)) AS active_users,
       active_users / cohort_size AS retention
FROM users, generate_series(0, (DATE '2024-03-10' - cohort_week) // 7) AS numbers(n)
GROUP BY cohort_week, n
