SELECT day AS metric_date, region, property_type, count(DISTINCT listing_id) AS active_listing_count
FROM market_events WHERE listing_id IS NOT NULL GROUP BY day, region, property_type
