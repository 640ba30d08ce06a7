-- Runs of equal profiles per user, without an end if they reach the last dump.
WITH dumps AS (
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
)
SELECT * REPLACE (nullif(end_date, max(end_date) OVER ()) AS end_date),
       versions.end_date = max(versions.end_date) OVER () AS is_current
FROM versions
