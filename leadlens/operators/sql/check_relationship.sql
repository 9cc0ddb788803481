SELECT * FROM staged_contacts c
WHERE c.listing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_listings l WHERE l.listing_id = c.listing_id)
