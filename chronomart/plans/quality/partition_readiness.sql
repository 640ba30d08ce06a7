-- Distinct keys and readiness per daily source and day.
WITH keys AS (
    SELECT 'user_snapshots' AS table_name, snapshot_date AS partition_date, user_id AS id FROM user_snapshots
    UNION ALL
    SELECT 'user_events', event_time::DATE, event_id FROM user_events
),
expected AS (
    SELECT unnest(['user_snapshots', 'user_events']) AS table_name, day::DATE AS partition_date
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-11', INTERVAL 1 DAY) AS days(day)
),
judged AS (
    SELECT table_name, partition_date, count(DISTINCT id) AS key_count,
           CASE WHEN key_count = 0 THEN 'missing'
                WHEN 2 * key_count < max(key_count) OVER (PARTITION BY table_name) THEN 'underfilled'
                ELSE 'ready' END AS status
    FROM expected LEFT JOIN keys USING (table_name, partition_date)
    GROUP BY table_name, partition_date
)
SELECT *, bool_and(status = 'ready') OVER (PARTITION BY partition_date) AS may_run
FROM judged
