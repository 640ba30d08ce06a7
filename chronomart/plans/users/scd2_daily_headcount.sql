-- Users per day and country, by expanding every run of one country.
WITH dumps AS (
    SELECT DISTINCT * FROM user_snapshots
),
runs AS (
    SELECT *, row_number() OVER same_user - row_number() OVER same_values AS run
    FROM dumps
    WINDOW same_user AS (PARTITION BY user_id ORDER BY snapshot_date),
           same_values AS (PARTITION BY user_id, country ORDER BY snapshot_date)
),
versions AS (
    SELECT user_id, country,
           min(snapshot_date) AS start_date, max(snapshot_date) AS end_date
    FROM runs
    GROUP BY user_id, country, run
)
SELECT day::DATE AS as_of_date, country, count(*) AS user_count,
       count(*) FILTER (day = start_date) AS started_count
FROM versions, generate_series(start_date, end_date, INTERVAL 1 DAY) AS days(day)
GROUP BY ALL
