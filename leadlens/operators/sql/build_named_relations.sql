SELECT 'stg_listings' AS relation_name, 'view' AS kind, count(*) AS row_count FROM current_listings
UNION ALL SELECT 'stg_contacts', 'view', count(*) FROM staged_contacts
UNION ALL SELECT 'int_metric_dates', 'view', coalesce(any_value(max_metric_date - min_metric_date + 1), 0) FROM calendar_ends
UNION ALL SELECT 'int_active_listings_by_day', 'view', count(*)
    FROM (SELECT DISTINCT day, listing_id, region, property_type FROM market_events WHERE listing_id IS NOT NULL)
UNION ALL SELECT 'mart_leads_per_active_listing', 'table', count(*) FROM leads_mart
