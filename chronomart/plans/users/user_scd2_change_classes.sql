-- The versions through 2024-03-09, compared with the dump of 2024-03-10.
WITH dumps AS (
    SELECT DISTINCT * FROM user_snapshots
),
runs AS (
    SELECT *, row_number() OVER same_user - row_number() OVER same_values AS run
    FROM dumps
    WHERE snapshot_date <= DATE '2024-03-09'
    WINDOW same_user AS (PARTITION BY user_id ORDER BY snapshot_date),
           same_values AS (PARTITION BY user_id, favorite_food, phone_os, job_title, country ORDER BY snapshot_date)
),
versions AS (
    SELECT user_id, favorite_food, phone_os, job_title, country,
           min(snapshot_date) AS start_date, max(snapshot_date) AS end_date
    FROM runs
    GROUP BY user_id, favorite_food, phone_os, job_title, country, run
),
dump AS (
    SELECT * FROM dumps WHERE snapshot_date = DATE '2024-03-10'
)
SELECT user_id, start_date, end_date,
       CASE WHEN end_date <> DATE '2024-03-09' THEN 'historical'
            WHEN dump.snapshot_date IS NULL THEN 'missing'
            WHEN [v.favorite_food, v.phone_os, v.job_title, v.country] IS NOT DISTINCT FROM
                 [dump.favorite_food, dump.phone_os, dump.job_title, dump.country] THEN 'unchanged'
            ELSE 'changed' END AS change_class
FROM versions AS v LEFT JOIN dump USING (user_id)
UNION ALL
SELECT user_id, snapshot_date, snapshot_date, 'new'
FROM dump ANTI JOIN (FROM versions WHERE end_date = DATE '2024-03-09') USING (user_id)
