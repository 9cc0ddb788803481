SELECT day AS metric_date, region, property_type, count(DISTINCT contact_id) AS leads_count
FROM market_events WHERE contact_id IS NOT NULL AND day IS NOT NULL GROUP BY day, region, property_type
