SELECT * FROM leads_mart
WHERE metric_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  AND region IN ('Val-d''Orbière', 'Haute-Sorelle')
  AND property_type IS NOT NULL
