, pairs AS (
    SELECT c.contact_id, c.contact_date, l.region, l.property_type
    FROM staged_contacts c JOIN current_listings l ON c.listing_id = l.listing_id
    WHERE c.contact_id IS NOT NULL AND c.contact_date IS NOT NULL
)
SELECT p.contact_date AS metric_date, p.region, p.property_type, count(DISTINCT p.contact_id) AS dropped_leads
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM leads_mart m WHERE m.metric_date = p.contact_date AND m.region = p.region
                  AND m.property_type = p.property_type)
GROUP BY ALL
