-- The last dump up to 2024-02-29, and since which dump each user has been in it unchanged.
WITH dumps AS (
    SELECT DISTINCT * FROM user_snapshots WHERE snapshot_date <= DATE '2024-02-29'
),
runs AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) - row_number() OVER same_values AS run
    FROM dumps
    WINDOW same_values AS (PARTITION BY user_id, favorite_food, phone_os, job_title, country ORDER BY snapshot_date)
)
SELECT user_id, favorite_food, phone_os, job_title, country, min(snapshot_date) AS unchanged_since
FROM runs
GROUP BY user_id, favorite_food, phone_os, job_title, country, run
HAVING max(snapshot_date) = (SELECT max(snapshot_date) FROM dumps)
