, orphans AS (
    SELECT * FROM staged_contacts c
    WHERE c.listing_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM current_listings l WHERE l.listing_id = c.listing_id)
)
SELECT listing_id, count(DISTINCT contact_id) AS leads, min(contact_date) AS first_contact_date,
       max(contact_date) AS last_contact_date
FROM orphans GROUP BY ALL
