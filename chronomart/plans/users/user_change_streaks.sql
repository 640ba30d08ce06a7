-- A change flag and its running sum per user and day.
WITH profiles AS (
    SELECT DISTINCT user_id, snapshot_date, struct_pack(favorite_food, phone_os, job_title, country) AS profile
    FROM user_snapshots
),
flagged AS (
    SELECT user_id, snapshot_date,
           (profile IS DISTINCT FROM lag(profile, 1, profile) OVER by_date)::INT AS change_indicator
    FROM profiles
    WINDOW by_date AS (PARTITION BY user_id ORDER BY snapshot_date)
)
SELECT *, sum(change_indicator) OVER (PARTITION BY user_id ORDER BY snapshot_date)::BIGINT AS streak_number
FROM flagged
