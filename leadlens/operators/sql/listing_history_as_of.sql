, run_rows AS (
    SELECT DISTINCT listing_id, property_type, city, region, price, created_at, updated_at, agent_id, feed_date
    FROM staged_listings WHERE listing_id IS NOT NULL AND listing_id <> ''
),
accepted_runs AS (
    SELECT * FROM run_rows QUALIFY count(*) OVER (PARTITION BY listing_id, feed_date) = 1
),
run_sequence AS (
    SELECT *, CAST(feed_date AS TIMESTAMP) AS valid_from,
        lag(feed_date) OVER w AS prev_run,
        lag(property_type) OVER w AS p_type, lag(city) OVER w AS p_city, lag(region) OVER w AS p_region,
        lag(price) OVER w AS p_price, lag(updated_at) OVER w AS p_updated
    FROM accepted_runs
    WINDOW w AS (PARTITION BY listing_id ORDER BY feed_date)
),
version_starts AS (
    SELECT * FROM run_sequence
    WHERE prev_run IS NULL
       OR property_type IS DISTINCT FROM p_type OR city IS DISTINCT FROM p_city
       OR region IS DISTINCT FROM p_region OR price IS DISTINCT FROM p_price
       OR updated_at IS DISTINCT FROM p_updated
),
listing_history AS (
    SELECT listing_id, property_type, city, region, price, created_at, updated_at, agent_id, valid_from,
        lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to
    FROM version_starts
)
SELECT listing_id, property_type, city, region, price, created_at, updated_at, agent_id, valid_from
FROM listing_history
WHERE valid_from <= TIMESTAMP '2025-06-30 23:59:59'
  AND (valid_to IS NULL OR TIMESTAMP '2025-06-30 23:59:59' < valid_to)
