-- What becomes of the daily and the cumulative load on each date, and what they store.
WITH days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-11', INTERVAL 1 DAY))::DATE AS run_date
),
sizes AS (
    SELECT run_date,
           (SELECT count(DISTINCT user_id) FROM user_snapshots WHERE snapshot_date = run_date) AS users,
           (SELECT count(DISTINCT event_id) FROM user_events WHERE event_time::DATE = run_date) AS events
    FROM days
),
gates AS (
    SELECT run_date,
           CASE WHEN users = 0 OR events = 0 THEN 'missing'
                WHEN 2 * users < max(users) OVER () OR 2 * events < max(events) OVER () THEN 'underfilled'
                ELSE 'loaded' END AS status
    FROM sizes
),
loads AS (
    SELECT 'daily' AS load_name, run_date, status, run_date AS counts_from FROM gates
    UNION ALL
    SELECT 'cumulative', run_date,
           if(status = 'loaded' AND bool_or(status <> 'loaded') OVER (ORDER BY run_date), 'blocked', status),
           DATE '2024-01-01'
    FROM gates
),
daily AS (
    SELECT s.user_id, snapshot_date, count(DISTINCT event_id) AS events
    FROM user_snapshots AS s LEFT JOIN user_events AS e ON e.user_id = s.user_id AND event_time::DATE = snapshot_date
    GROUP BY ALL
)
SELECT load_name, run_date, status,
       count(DISTINCT user_id) FILTER (status = 'loaded') AS stored_rows,
       coalesce(sum(events) FILTER (status = 'loaded'), 0)::BIGINT AS stored_events
FROM loads LEFT JOIN daily ON snapshot_date BETWEEN counts_from AND run_date
GROUP BY load_name, run_date, status
