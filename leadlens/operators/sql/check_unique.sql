SELECT contact_id, count(*) AS n FROM staged_contacts WHERE contact_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
