-- Runs of equal profiles per user, over the dumps that had arrived when 2024-02-15 began.
WITH dumps AS (
    SELECT DISTINCT *
    FROM user_snapshots AS s
    WHERE coalesce((SELECT min(arrived_at) FROM user_dump_arrivals AS a WHERE a.snapshot_date = s.snapshot_date),
                   (snapshot_date + 1)::TIMESTAMP) <= TIMESTAMP '2024-02-15'
),
runs AS (
    SELECT *, row_number() OVER same_user - row_number() OVER same_values AS run
    FROM dumps
    WINDOW same_user AS (PARTITION BY user_id ORDER BY snapshot_date),
           same_values AS (PARTITION BY user_id, favorite_food, phone_os, job_title, country ORDER BY snapshot_date)
)
SELECT user_id, favorite_food, phone_os, job_title, country, min(snapshot_date) AS start_date,
       nullif(max(snapshot_date), (SELECT max(snapshot_date) FROM dumps)) AS end_date
FROM runs
GROUP BY user_id, favorite_food, phone_os, job_title, country, run
