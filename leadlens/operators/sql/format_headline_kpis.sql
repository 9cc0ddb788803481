, filtered AS (SELECT * FROM leads_mart WHERE region IS NOT NULL AND property_type IS NOT NULL),
latest AS (SELECT * FROM filtered WHERE metric_date = (SELECT max(metric_date) FROM filtered)),
kpis AS (
    SELECT max(metric_date) AS latest_date, CAST(coalesce(sum(leads_count), 0) AS BIGINT) AS total_leads,
           avg(leads_per_active_listing) AS avg_leads_per_active_listing
    FROM latest
)
SELECT strftime(latest_date, '%Y-%m-%d') AS latest_date_text,
       format('{:,}', total_leads) AS total_leads_text,
       CASE WHEN avg_leads_per_active_listing IS NOT NULL THEN printf('%.2f', avg_leads_per_active_listing) END AS avg_text
FROM kpis
