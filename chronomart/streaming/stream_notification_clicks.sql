-- Clicks within five minutes of their notification.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT sent.event_id AS sent_event_id, click.event_id AS click_event_id, notification_id,
       sent.user_id, sent.campaign_id, sent.event_time AS sent_at, click.event_time AS clicked_at
FROM facts AS sent JOIN facts AS click USING (notification_id)
WHERE sent.event_type = 'sent' AND click.event_type = 'click'
  AND clicked_at > sent_at AND clicked_at <= sent_at + INTERVAL 300 SECOND
