SELECT * FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY metric_date DESC NULLS LAST, leads_per_active_listing DESC NULLS LAST,
        region ASC NULLS LAST, property_type ASC NULLS LAST) AS BIGINT) AS position
    FROM leads_mart
) WHERE position <= 100
