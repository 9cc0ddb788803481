, filtered AS (SELECT * FROM leads_mart WHERE region IS NOT NULL AND property_type IS NOT NULL),
latest AS (SELECT * FROM filtered WHERE metric_date = (SELECT max(metric_date) FROM filtered))
SELECT *, CAST(row_number() OVER (ORDER BY leads_per_active_listing DESC NULLS LAST, leads_count DESC NULLS LAST,
    region ASC NULLS LAST, property_type ASC NULLS LAST) AS BIGINT) AS position
FROM latest
