-- Per user and attribute, the first candidate value that is not blank.
WITH latest AS (
    SELECT * FROM user_snapshots
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) = 1
),
candidates AS (
    SELECT *, row_number() OVER by_trust AS rank
    FROM (FROM latest UNION ALL BY NAME FROM crm_contacts)
    WHERE user_id IS NOT NULL
    WINDOW by_trust AS (PARTITION BY user_id ORDER BY updated_at DESC NULLS FIRST, contact_id DESC)
)
SELECT user_id,
       arg_min(email, rank) FILTER (trim(email, ' ') <> '') AS email,
       arg_min(birthday, rank) FILTER (birthday IS NOT NULL) AS birthday,
       arg_min(job_title, rank) FILTER (trim(job_title, ' ') <> '') AS job_title,
       arg_min(country, rank) FILTER (trim(country, ' ') <> '') AS country,
       arg_min(full_name, rank) FILTER (trim(full_name, ' ') <> '') AS full_name,
       arg_min(phone, rank) FILTER (trim(phone, ' ') <> '') AS phone,
       count(snapshot_date) > 0 AS in_snapshots,
       count(contact_id) AS contact_count
FROM candidates
GROUP BY user_id
