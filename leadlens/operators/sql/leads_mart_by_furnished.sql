, furnished_now AS (
    SELECT DISTINCT listing_id, region, property_type, created_at, updated_at, furnished FROM latest_listing_rows
),
furnished_events AS (
    SELECT CAST(unnest(generate_series(created_at, least(updated_at + 30, max_metric_date), INTERVAL 1 DAY)) AS DATE) AS day,
        listing_id, CAST(NULL AS VARCHAR) AS contact_id, region, property_type, furnished
    FROM furnished_now, calendar_ends
    WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
    UNION ALL
    SELECT c.contact_date, NULL, c.contact_id, l.region, l.property_type, l.furnished
    FROM staged_contacts c JOIN furnished_now l USING (listing_id)
),
cells AS (
    SELECT day AS metric_date, region, property_type, furnished, count(DISTINCT listing_id) AS active_listing_count,
        -- Leads meet a cell by equal values, and NULL equals nothing.
        CASE WHEN region IS NULL OR property_type IS NULL OR furnished IS NULL THEN 0 ELSE count(DISTINCT contact_id) END AS leads_count
    FROM furnished_events
    GROUP BY day, region, property_type, furnished
    HAVING count(listing_id) > 0
)
SELECT metric_date, region, property_type, furnished, active_listing_count, leads_count,
    ((20000 * leads_count + active_listing_count) // (2 * active_listing_count)) / 10000.0 AS leads_per_active_listing
FROM cells
