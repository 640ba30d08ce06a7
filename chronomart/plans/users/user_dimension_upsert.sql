-- Each user's newest support-desk record, or else the latest dump row.
WITH latest AS (
    SELECT * FROM user_snapshots
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) = 1
),
newest AS (
    SELECT * FROM crm_contacts
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, contact_id DESC) = 1
)
SELECT user_id, email, birthday, job_title, country,
       if(user_id IN (SELECT user_id FROM latest), 'updated', 'inserted') AS merge_action
FROM newest
UNION ALL
SELECT user_id, email, birthday, job_title, country, 'kept'
FROM latest ANTI JOIN newest USING (user_id)
