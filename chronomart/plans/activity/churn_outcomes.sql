-- The users at risk on 2024-02-25, their idle days by then, and whether they went on to churn.
WITH active AS (
    SELECT user_id, DATE '2024-02-25' - event_time::DATE AS age
    FROM user_events
    WHERE event_type IN ('login', 'click', 'purchase') AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, min(age) FILTER (age >= 0) AS idle_days, NOT bool_or(age BETWEEN -14 AND -1) AS churned
FROM active
GROUP BY user_id
HAVING idle_days < 14
