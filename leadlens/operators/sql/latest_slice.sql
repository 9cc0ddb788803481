, filtered AS (SELECT * FROM leads_mart WHERE region IS NOT NULL AND property_type IS NOT NULL)
SELECT * FROM filtered WHERE metric_date = (SELECT max(metric_date) FROM filtered)
