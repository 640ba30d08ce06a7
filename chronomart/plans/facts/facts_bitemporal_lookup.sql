-- The whole history at every arrival of a dump; each event meets that of its own arrival, and the last.
WITH dumps AS (
    SELECT DISTINCT user_id, snapshot_date, favorite_food, phone_os, job_title, country,
           coalesce((SELECT min(arrived_at) FROM user_dump_arrivals AS a WHERE a.snapshot_date = s.snapshot_date),
                    (snapshot_date + 1)::TIMESTAMP) AS arrived_at
    FROM user_snapshots AS s
),
instants AS (
    SELECT arrived_at AS instant, max(max(snapshot_date)) OVER (ORDER BY arrived_at) AS newest
    FROM dumps
    GROUP BY arrived_at
),
runs AS (
    SELECT *, row_number() OVER same_user - row_number() OVER same_values AS run
    FROM instants JOIN dumps ON arrived_at <= instant
    WINDOW same_user AS (PARTITION BY instant, user_id ORDER BY snapshot_date),
           same_values AS (PARTITION BY instant, user_id, favorite_food, phone_os, job_title, country
                           ORDER BY snapshot_date)
),
versions AS (
    SELECT instant, user_id, favorite_food, phone_os, job_title, country, min(snapshot_date) AS start_date,
           if(max(snapshot_date) = newest, DATE 'infinity', max(snapshot_date)) AS end_date
    FROM runs
    GROUP BY instant, newest, user_id, favorite_food, phone_os, job_title, country, run
),
firsts AS (
    SELECT event_id, received_at, user_id, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
facts AS (
    SELECT firsts.*, instant AS on_arrival, (SELECT max(instant) FROM instants) AS latest
    FROM firsts ASOF LEFT JOIN instants ON received_at >= instant
)
SELECT event_id, received_at, f.user_id, event_date,
       t.start_date AS version_start_then, t.favorite_food AS favorite_food_then, t.phone_os AS phone_os_then,
       t.job_title AS job_title_then, t.country AS country_then,
       n.start_date AS version_start_now, n.favorite_food AS favorite_food_now, n.phone_os AS phone_os_now,
       n.job_title AS job_title_now, n.country AS country_now,
       (t.favorite_food, t.phone_os, t.job_title, t.country)
           IS DISTINCT FROM (n.favorite_food, n.phone_os, n.job_title, n.country) AS is_restated
FROM facts AS f
LEFT JOIN versions AS t
  ON t.user_id = f.user_id AND t.instant = on_arrival AND event_date BETWEEN t.start_date AND t.end_date
LEFT JOIN versions AS n
  ON n.user_id = f.user_id AND n.instant = latest AND event_date BETWEEN n.start_date AND n.end_date
