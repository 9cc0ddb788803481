, filtered AS (SELECT * FROM leads_mart WHERE region IS NOT NULL AND property_type IS NOT NULL),
sums AS (
    SELECT metric_date, CAST(sum(active_listing_count) AS BIGINT) AS active_listing_count,
           CAST(sum(leads_count) AS BIGINT) AS leads_count
    FROM filtered GROUP BY ALL
)
SELECT *, CASE WHEN active_listing_count <> 0 THEN leads_count / active_listing_count END AS leads_per_active_listing
FROM sums
