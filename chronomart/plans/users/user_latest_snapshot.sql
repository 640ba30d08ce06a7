-- The newest dump at or before 2024-02-11.
SELECT DISTINCT *
FROM user_snapshots
WHERE snapshot_date <= DATE '2024-02-11'
QUALIFY snapshot_date = max(snapshot_date) OVER ()
