-- Every daily snapshot of every user, with the loads in which its first and its last active date arrived.
WITH active AS (
    SELECT user_id, event_time::DATE AS day, min(least(greatest(received_at::DATE - DATE '2024-03-07', 0), 4)) AS arrived_in
    FROM user_events
    WHERE user_id IS NOT NULL AND event_type IN ('login', 'click', 'purchase') AND event_time < TIMESTAMP '2024-03-11'
    GROUP BY ALL
),
spine AS (
    SELECT user_id, unnest(generate_series(min(day), DATE '2024-03-10', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM active
    GROUP BY user_id
)
SELECT user_id, snapshot_date, list(day ORDER BY day) AS dates_active,
       (snapshot_date - max(day))::INT AS days_since_active,
       greatest(min(arrived_in), snapshot_date - DATE '2024-03-07')::INT AS added_in_load,
       greatest(max(arrived_in), snapshot_date - DATE '2024-03-07')::INT AS changed_in_load
FROM spine JOIN active USING (user_id)
WHERE day <= snapshot_date
GROUP BY user_id, snapshot_date
