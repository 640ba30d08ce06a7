-- The first valid log line of each action.
WITH messages AS (
    SELECT *, if(json_valid(msg) AND regexp_matches(msg, '^\s*\{'), msg, NULL) AS message FROM raw_logs
),
fields AS (
    SELECT *, lower(trim(message ->> 'ACT', ' ')) AS action, message ->> 'TS' AS ts, message ->> 'QTY' AS qty,
           CASE WHEN regexp_full_match(ts, '\d{13}') THEN epoch_ms(ts::BIGINT)
                WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND ts >= '0001'
                    THEN try_cast(ts AS TIMESTAMP) END AS occurred_at
    FROM messages
),
judged AS (
    SELECT *, CASE WHEN message IS NULL THEN 'malformed'
                   WHEN txn_id IS NULL THEN 'missing_id'
                   WHEN uid IS NULL THEN 'missing_user'
                   WHEN coalesce(action, '') NOT IN ('login', 'purchase', 'run') THEN 'bad_action'
                   WHEN occurred_at IS NULL THEN 'bad_time' END AS reason
    FROM fields
)
SELECT txn_id AS action_id, uid AS user_id, action, occurred_at, rcv_ts AS received_at,
       CASE WHEN regexp_full_match(qty, '-?\d{1,18}') THEN qty::BIGINT END AS quantity,
       message ->> '$.ctx.dev' AS device
FROM judged
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY rcv_ts, rec_id) = 1
