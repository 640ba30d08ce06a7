-- Runs of consecutive dumps in which a user has an equal profile.
WITH dumps AS (
    SELECT DISTINCT * FROM user_snapshots
),
runs AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) - row_number() OVER same_values AS run
    FROM dumps
    WINDOW same_values AS (PARTITION BY user_id, favorite_food, phone_os, job_title, country ORDER BY snapshot_date)
)
SELECT user_id, favorite_food, phone_os, job_title, country,
       min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       (SELECT max(snapshot_date) FROM dumps) AS as_of_date
FROM runs
GROUP BY user_id, favorite_food, phone_os, job_title, country, run
