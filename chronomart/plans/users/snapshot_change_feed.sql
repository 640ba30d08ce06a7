-- A full comparison of every dump with the one before.
WITH profiles AS (
    SELECT DISTINCT user_id, snapshot_date, struct_pack(favorite_food, phone_os, job_title, country) AS profile
    FROM user_snapshots
),
calendar AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM profiles)
),
earlier AS (
    SELECT user_id, next_date AS snapshot_date, profile
    FROM profiles JOIN calendar USING (snapshot_date)
    WHERE next_date IS NOT NULL
)
SELECT user_id, snapshot_date AS change_date,
       CASE WHEN earlier.profile IS NULL THEN 'insert' WHEN profiles.profile IS NULL THEN 'delete'
            ELSE 'update' END AS operation,
       unnest(coalesce(profiles.profile, earlier.profile))
FROM profiles FULL JOIN earlier USING (user_id, snapshot_date)
WHERE profiles.profile IS DISTINCT FROM earlier.profile
