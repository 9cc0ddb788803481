, filtered AS (SELECT * FROM leads_mart WHERE region IS NOT NULL AND property_type IS NOT NULL),
latest AS (SELECT * FROM filtered WHERE metric_date = (SELECT max(metric_date) FROM filtered)),
sums AS (
    SELECT property_type, CAST(sum(active_listing_count) AS BIGINT) AS active_listing_count,
           CAST(sum(leads_count) AS BIGINT) AS leads_count
    FROM latest GROUP BY ALL
),
ratios AS (
    SELECT *, CASE WHEN active_listing_count <> 0 THEN leads_count / active_listing_count END AS leads_per_active_listing
    FROM sums
)
SELECT *, CAST(row_number() OVER (ORDER BY leads_per_active_listing DESC NULLS LAST, property_type ASC NULLS LAST) AS BIGINT) AS position
FROM ratios
