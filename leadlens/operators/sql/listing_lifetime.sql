, lifetime_days AS (
    SELECT listing_id, region, property_type, count(DISTINCT day) AS active_days
    FROM market_events WHERE listing_id IS NOT NULL GROUP BY listing_id, region, property_type
),
lifetime_leads AS (
    SELECT listing_id, count(DISTINCT contact_id) AS leads
    FROM staged_contacts WHERE contact_id IS NOT NULL AND contact_date IS NOT NULL GROUP BY ALL
)
SELECT d.listing_id, d.region, d.property_type, CAST(d.active_days AS BIGINT) AS active_days,
    CAST(coalesce(l.leads, 0) AS BIGINT) AS leads,
    ((20000 * coalesce(l.leads, 0) + d.active_days) // (2 * d.active_days)) / 10000.0 AS leads_per_active_day
FROM lifetime_days d LEFT JOIN lifetime_leads l ON d.listing_id = l.listing_id
