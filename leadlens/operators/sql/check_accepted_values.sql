SELECT property_type, count(*) AS n FROM staged_listings
WHERE property_type IS NOT NULL AND property_type NOT IN ('apartment', 'house', 'parking')
GROUP BY ALL
