-- Each event with its campaign and with its user's row of the same day.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
dumps AS (
    SELECT DISTINCT * FROM user_snapshots
)
SELECT event_id, facts.user_id, event_type, event_time, campaign_id, amount_cents,
       campaign_name, channel, category, country, phone_os
FROM facts
LEFT JOIN campaigns USING (campaign_id)
LEFT JOIN dumps ON dumps.user_id = facts.user_id AND snapshot_date = event_date
