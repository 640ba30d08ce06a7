-- Each event with the run of its user's profile that covers its day.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
dumps AS (
    SELECT DISTINCT * FROM user_snapshots
),
runs AS (
    SELECT *, row_number() OVER same_user - row_number() OVER same_values AS run
    FROM dumps
    WINDOW same_user AS (PARTITION BY user_id ORDER BY snapshot_date),
           same_values AS (PARTITION BY user_id, favorite_food, phone_os, job_title, country ORDER BY snapshot_date)
),
versions AS (
    SELECT user_id, favorite_food, phone_os, job_title, country,
           min(snapshot_date) AS start_date, max(snapshot_date) AS end_date
    FROM runs
    GROUP BY user_id, favorite_food, phone_os, job_title, country, run
),
marked AS (
    SELECT *, end_date = max(end_date) OVER () AS is_current FROM versions
)
SELECT event_id, facts.user_id, event_date, start_date AS version_start,
       favorite_food, phone_os, job_title, country
FROM facts
LEFT JOIN marked
  ON marked.user_id = facts.user_id AND start_date <= event_date AND (is_current OR event_date <= end_date)
