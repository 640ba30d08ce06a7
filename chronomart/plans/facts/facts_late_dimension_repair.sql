-- Each event with its user's latest dump row up to its day: among all dumps, and among those of its own load.
WITH dumps AS (
    SELECT DISTINCT user_id, snapshot_date, [country, phone_os] AS copied,
           coalesce((SELECT min(arrived_at) FROM user_dump_arrivals AS a WHERE a.snapshot_date = s.snapshot_date),
                    (snapshot_date + 1)::TIMESTAMP) AS arrived_at
    FROM user_snapshots AS s
),
events AS (
    SELECT event_id, user_id, event_type, amount_cents, event_time::DATE AS event_date,
           CASE WHEN received_at < TIMESTAMP '2024-02-01' THEN TIMESTAMP '2024-02-01'
                WHEN received_at < TIMESTAMP '2024-03-01' THEN TIMESTAMP '2024-03-01'
                ELSE TIMESTAMP 'infinity' END AS load_ends
    FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
found AS (
    SELECT event_id, max(snapshot_date) AS dimension_date, arg_max(copied, snapshot_date) AS final_values,
           max(snapshot_date) FILTER (arrived_at < load_ends) AS first_dimension_date,
           arg_max(copied, snapshot_date) FILTER (arrived_at < load_ends) AS first_values
    FROM events JOIN dumps USING (user_id)
    WHERE snapshot_date <= event_date
    GROUP BY event_id
)
SELECT event_id, user_id, event_type, amount_cents, event_date, final_values[1] AS country, final_values[2] AS phone_os,
       dimension_date, first_dimension_date,
       country IS DISTINCT FROM first_values[1] OR phone_os IS DISTINCT FROM first_values[2] AS was_repaired
FROM events LEFT JOIN found USING (event_id)
