-- Each user's first birthday, and whether any row differs from it.
WITH dumps AS (
    SELECT *, first_value(birthday) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS original
    FROM user_snapshots
)
SELECT user_id, min(snapshot_date) AS first_date, original AS birthday,
       bool_or(dumps.birthday IS DISTINCT FROM original) AS differs_later
FROM dumps
GROUP BY user_id, original
