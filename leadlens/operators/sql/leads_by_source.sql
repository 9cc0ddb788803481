SELECT c.contact_date AS metric_date, l.region, l.property_type, c.contact_source,
    CAST(count(DISTINCT c.contact_id) AS BIGINT) AS leads_count
FROM staged_contacts c JOIN current_listings l ON c.listing_id = l.listing_id
WHERE c.contact_id IS NOT NULL AND c.contact_date IS NOT NULL
GROUP BY ALL
