-- The whole history at every arrival, and then the spans of arrivals through which each version held.
WITH dumps AS (
    SELECT DISTINCT user_id, snapshot_date, favorite_food, phone_os, job_title, country,
           coalesce((SELECT min(arrived_at) FROM user_dump_arrivals AS a WHERE a.snapshot_date = s.snapshot_date),
                    (snapshot_date + 1)::TIMESTAMP) AS arrived_at
    FROM user_snapshots AS s
),
instants AS (
    SELECT arrived_at AS instant, row_number() OVER in_order AS step, lead(arrived_at) OVER in_order AS next_instant,
           max(max(snapshot_date)) OVER in_order AS newest
    FROM dumps
    GROUP BY arrived_at
    WINDOW in_order AS (ORDER BY arrived_at)
),
runs AS (
    SELECT *, row_number() OVER same_user - row_number() OVER same_values AS run
    FROM instants JOIN dumps ON arrived_at <= instant
    WINDOW same_user AS (PARTITION BY step, user_id ORDER BY snapshot_date),
           same_values AS (PARTITION BY step, user_id, favorite_food, phone_os, job_title, country ORDER BY snapshot_date)
),
versions AS (
    SELECT step, instant, next_instant,
           {user_id: user_id, favorite_food: favorite_food, phone_os: phone_os, job_title: job_title, country: country,
            start_date: min(snapshot_date), end_date: nullif(max(snapshot_date), newest)} AS version
    FROM runs
    GROUP BY step, instant, next_instant, newest, user_id, favorite_food, phone_os, job_title, country, run
),
spans AS (
    SELECT *, step - row_number() OVER (PARTITION BY version ORDER BY step) AS span FROM versions
),
beliefs AS (
    SELECT version, min(instant) AS known_from, last(next_instant ORDER BY step) AS known_to
    FROM spans
    GROUP BY version, span
)
SELECT version.*, known_from, known_to FROM beliefs
