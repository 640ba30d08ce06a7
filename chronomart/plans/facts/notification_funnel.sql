-- The funnel per campaign, from every chain of notification, click and purchase.
WITH facts AS (
    SELECT *, event_time::DATE AS event_date FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT sent.campaign_id,
       count(DISTINCT sent.event_id) AS sent_count,
       count(DISTINCT sent.event_id) FILTER (click.event_id IS NOT NULL) AS clicked_count,
       count(DISTINCT sent.event_id) FILTER (purchase.event_id IS NOT NULL) AS converted_count
FROM (FROM facts WHERE event_type = 'sent') AS sent
LEFT JOIN (FROM facts WHERE event_type = 'click') AS click
  ON click.user_id = sent.user_id AND click.event_time > sent.event_time
 AND click.event_time <= sent.event_time + INTERVAL 300 SECOND
LEFT JOIN (FROM facts WHERE event_type = 'purchase') AS purchase
  ON purchase.user_id = click.user_id AND purchase.event_time > click.event_time
 AND purchase.event_time <= click.event_time + INTERVAL 300 SECOND
WHERE sent.user_id IS NOT NULL AND sent.event_time IS NOT NULL
GROUP BY sent.campaign_id
