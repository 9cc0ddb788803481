, cells AS (
    SELECT day AS metric_date, city, property_type, count(DISTINCT listing_id) AS active_listing_count,
        -- Leads meet a cell by equal values, and NULL equals nothing.
        CASE WHEN city IS NULL OR property_type IS NULL THEN 0 ELSE count(DISTINCT contact_id) END AS leads_count
    FROM market_events
    GROUP BY day, city, property_type
    HAVING count(listing_id) > 0
)
SELECT metric_date, city, property_type, active_listing_count, leads_count,
    ((20000 * leads_count + active_listing_count) // (2 * active_listing_count)) / 10000.0 AS leads_per_active_listing
FROM cells
