-- All delays of each device in seconds, ascending.
SELECT coalesce(device, 'unknown') AS device,
       list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1e6)) AS delays
FROM user_events
WHERE event_time IS NOT NULL
GROUP BY ALL
