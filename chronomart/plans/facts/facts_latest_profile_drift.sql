-- Events per week whose user's profile on that day differs from the user's latest.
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
),
latest AS (
    SELECT * FROM dumps
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) = 1
)
SELECT date_trunc('week', event_date)::DATE AS week_start, count(*) AS event_count,
       count(*) FILTER (marked.favorite_food IS DISTINCT FROM latest.favorite_food) AS wrong_favorite_food,
       count(*) FILTER (marked.phone_os IS DISTINCT FROM latest.phone_os) AS wrong_phone_os,
       count(*) FILTER (marked.job_title IS DISTINCT FROM latest.job_title) AS wrong_job_title,
       count(*) FILTER (marked.country IS DISTINCT FROM latest.country) AS wrong_country
FROM facts JOIN marked USING (user_id) JOIN latest USING (user_id)
WHERE start_date <= event_date AND (is_current OR event_date <= end_date)
GROUP BY week_start
