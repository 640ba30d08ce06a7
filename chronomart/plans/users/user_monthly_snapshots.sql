-- Each month's last dump.
SELECT DISTINCT date_trunc('month', snapshot_date)::DATE AS snapshot_month, *
FROM user_snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY snapshot_month)
