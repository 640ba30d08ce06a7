-- Each user's latest row.
SELECT * RENAME (snapshot_date AS last_date)
FROM user_snapshots
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) = 1
