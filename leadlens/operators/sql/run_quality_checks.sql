, checks AS (
    SELECT 'listings' AS table_name, 'listing_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM current_listings
    UNION ALL SELECT 'listings', 'property_type', 'not_null', count(*) FILTER (WHERE property_type IS NULL) FROM current_listings
    UNION ALL SELECT 'listings', 'price', 'not_null', count(*) FILTER (WHERE price IS NULL) FROM current_listings
    UNION ALL SELECT 'listings', 'created_at', 'not_null', count(*) FILTER (WHERE created_at IS NULL) FROM current_listings
    UNION ALL SELECT 'listings', 'updated_at', 'not_null', count(*) FILTER (WHERE updated_at IS NULL) FROM current_listings
    UNION ALL SELECT 'listings', 'listing_id', 'unique', (SELECT count(*) FROM (SELECT listing_id FROM current_listings WHERE listing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'listings', 'property_type', 'accepted_values', count(*) FILTER (WHERE property_type NOT IN ('apartment', 'house', 'parking')) FROM current_listings
    UNION ALL SELECT 'contacts', 'contact_id', 'not_null', count(*) FILTER (WHERE contact_id IS NULL) FROM staged_contacts
    UNION ALL SELECT 'contacts', 'listing_id', 'not_null', count(*) FILTER (WHERE listing_id IS NULL) FROM staged_contacts
    UNION ALL SELECT 'contacts', 'contact_timestamp', 'not_null', count(*) FILTER (WHERE contact_timestamp IS NULL) FROM staged_contacts
    UNION ALL SELECT 'contacts', 'contact_id', 'unique', (SELECT count(*) FROM (SELECT contact_id FROM staged_contacts WHERE contact_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'contacts', 'contact_source', 'accepted_values', count(*) FILTER (WHERE contact_source NOT IN ('organic', 'paid', 'partner')) FROM staged_contacts
    UNION ALL SELECT 'contacts', 'listing_id', 'relationships', count(*) FILTER (WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM current_listings)) FROM staged_contacts
    UNION ALL SELECT 'mart', 'metric_date', 'not_null', count(*) FILTER (WHERE metric_date IS NULL) FROM leads_mart
    UNION ALL SELECT 'mart', 'region', 'not_null', count(*) FILTER (WHERE region IS NULL) FROM leads_mart
    UNION ALL SELECT 'mart', 'property_type', 'not_null', count(*) FILTER (WHERE property_type IS NULL) FROM leads_mart
    UNION ALL SELECT 'mart', 'active_listing_count', 'not_null', count(*) FILTER (WHERE active_listing_count IS NULL) FROM leads_mart
    UNION ALL SELECT 'mart', 'leads_count', 'not_null', count(*) FILTER (WHERE leads_count IS NULL) FROM leads_mart
    UNION ALL SELECT 'mart', 'leads_per_active_listing', 'not_null', count(*) FILTER (WHERE leads_per_active_listing IS NULL) FROM leads_mart
)
SELECT table_name, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
