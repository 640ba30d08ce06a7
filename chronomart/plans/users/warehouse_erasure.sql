-- The rows per user of five derived tables as of two dates, counted with and without the erased users.
WITH stages(is_final, as_of) AS (
    VALUES (false, DATE '2024-03-03'), (true, DATE '2024-03-10')
),
dumps AS (
    SELECT DISTINCT is_final, user_id, snapshot_date, [favorite_food, phone_os, job_title, country] AS profile
    FROM stages JOIN user_snapshots ON snapshot_date <= as_of
),
contacts AS (
    SELECT DISTINCT is_final, user_id FROM stages JOIN crm_contacts ON updated_at::DATE <= as_of WHERE user_id IS NOT NULL
),
stored(table_name, is_final, user_id, row_count) AS (
    SELECT 'user_master', *, 1 FROM (SELECT is_final, user_id FROM dumps UNION SELECT * FROM contacts)
    UNION ALL
    SELECT 'current_contacts', *, 1 FROM contacts
    UNION ALL
    SELECT 'users_by_month', is_final, user_id, 1 FROM dumps
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY is_final, date_trunc('month', snapshot_date))
    UNION ALL
    SELECT 'user_history', is_final, user_id, 1 FROM dumps
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY is_final, user_id ORDER BY snapshot_date)
    UNION ALL
    SELECT 'all_users', is_final, user_id, as_of - min(event_time::DATE) + 1
    FROM stages JOIN user_events ON event_time::DATE <= as_of
    WHERE user_id IS NOT NULL AND event_type IN ('login', 'click', 'purchase')
    GROUP BY is_final, as_of, user_id
),
flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM user_deletions) AS is_erased FROM stored
),
names(table_name) AS (
    VALUES ('user_master'), ('current_contacts'), ('users_by_month'), ('user_history'), ('all_users')
)
SELECT table_name,
       coalesce(sum(row_count) FILTER (NOT is_final), 0)::BIGINT AS rows_before,
       coalesce(sum(row_count) FILTER (NOT is_final AND is_erased), 0)::BIGINT AS rows_erased,
       count(DISTINCT user_id) FILTER (NOT is_final AND is_erased) AS users_erased,
       coalesce(sum(row_count) FILTER (is_final AND NOT is_erased), 0)::BIGINT AS rows_final
FROM names LEFT JOIN flagged USING (table_name)
GROUP BY table_name
