SELECT listing_id, property_type, city, region, price, created_at, updated_at, agent_id, feed_date, file_id, furnished
FROM staged_listings_all
