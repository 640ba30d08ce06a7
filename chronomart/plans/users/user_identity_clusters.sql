-- Chains of contacts, by passing on the smallest id until nothing changes.
WITH RECURSIVE mentions AS (
    SELECT contact_id, unnest([
               'account ' || user_id,
               'email ' || nullif(lower(trim(email, ' ')), ''),
               'phone ' || nullif(trim(phone, ' '), '')
           ]) AS identifier
    FROM crm_contacts
),
spokes AS (
    SELECT contact_id, min(contact_id) OVER (PARTITION BY identifier) AS hub
    FROM mentions
    WHERE identifier IS NOT NULL
),
links(near, far) AS (
    SELECT unnest([contact_id, hub]), unnest([hub, contact_id]) FROM spokes
),
labels(contact_id, label) USING KEY (contact_id) AS (
    SELECT DISTINCT contact_id, contact_id FROM crm_contacts
    UNION ALL
    SELECT far, min(changed.label)
    FROM labels AS changed
    JOIN links ON near = changed.contact_id
    JOIN recurring.labels AS known ON far = known.contact_id
    WHERE changed.label < known.label
    GROUP BY far
)
SELECT contact_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS contact_count,
       count(DISTINCT user_id) OVER (PARTITION BY label) AS account_count
FROM labels JOIN crm_contacts USING (contact_id)
