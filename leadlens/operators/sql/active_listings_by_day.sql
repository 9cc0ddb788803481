SELECT DISTINCT day AS metric_date, listing_id, property_type, region FROM market_events WHERE listing_id IS NOT NULL
