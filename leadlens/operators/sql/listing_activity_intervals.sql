SELECT
    listing_id, region, property_type,
    created_at AS active_from,
    CAST(updated_at + 30 AS DATE) AS active_to,
    created_at IS NULL OR updated_at IS NULL OR updated_at + 30 < created_at AS never_active
FROM current_listings
