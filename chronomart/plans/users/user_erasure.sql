-- Rows of users with a deletion request, per table and day.
WITH personal AS (
    SELECT 'user_snapshots' AS table_name, snapshot_date AS partition_date, user_id FROM user_snapshots
    UNION ALL
    SELECT 'crm_contacts', updated_at::DATE, user_id FROM crm_contacts
),
flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM user_deletions) AS is_erased FROM personal
)
SELECT table_name, partition_date, count(*) AS rows_before, count(*) FILTER (is_erased) AS rows_erased,
       rows_before - rows_erased AS rows_after, count(DISTINCT user_id) FILTER (is_erased) AS users_erased
FROM flagged
GROUP BY table_name, partition_date
