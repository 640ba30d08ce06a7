-- Each user's first and latest favourite food, and its last change.
WITH dumps AS (
    SELECT *, favorite_food IS DISTINCT FROM lag(favorite_food, 1, favorite_food) OVER by_date AS changed
    FROM user_snapshots
    WINDOW by_date AS (PARTITION BY user_id ORDER BY snapshot_date)
)
SELECT user_id, min(snapshot_date) AS created_date,
       first(favorite_food ORDER BY snapshot_date) AS original_food,
       last(favorite_food ORDER BY snapshot_date) AS current_food,
       max(snapshot_date) FILTER (changed) AS last_change_date
FROM dumps
GROUP BY user_id
