SELECT * FROM staged_listings
