-- Changes and versions per user attribute.
WITH cells AS (
    SELECT *
    FROM (SELECT DISTINCT user_id, snapshot_date, COLUMNS(* EXCLUDE (user_id, snapshot_date))::VARCHAR
          FROM user_snapshots)
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (email, birthday, favorite_food, phone_os, job_title, country, heart_rate)
    )
),
flagged AS (
    SELECT *, value IS DISTINCT FROM lag(value, 1, value) OVER by_date AS changed
    FROM cells
    WINDOW by_date AS (PARTITION BY attribute, user_id ORDER BY snapshot_date)
)
SELECT attribute, count(*) AS snapshot_rows, count(*) FILTER (changed) AS change_count,
       count(DISTINCT user_id) FILTER (changed) AS changed_users,
       change_count + count(DISTINCT user_id) AS version_count,
       snapshot_rows / version_count AS rows_per_version
FROM flagged
GROUP BY attribute
