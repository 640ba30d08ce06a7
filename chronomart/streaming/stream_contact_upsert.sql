-- Each user's newest support-desk record.
SELECT user_id, contact_id, updated_at, full_name, email, phone, birthday, job_title, country
FROM crm_contacts
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, contact_id DESC) = 1
