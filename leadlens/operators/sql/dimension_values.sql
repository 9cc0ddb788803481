, vals AS (
    SELECT DISTINCT 'region' AS column_name, region AS value FROM leads_mart WHERE region IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'property_type', property_type FROM leads_mart WHERE property_type IS NOT NULL
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS BIGINT) AS position
FROM vals
