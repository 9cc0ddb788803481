SELECT contact_id, count(*) AS row_count,
    count(DISTINCT (listing_id, contact_source, contact_timestamp)) AS versions,
    count(DISTINCT file_id) AS files,
    count(DISTINCT (listing_id, contact_source, contact_timestamp)) > 1 AS conflicting
FROM staged_contacts WHERE contact_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
