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
, leads_as_was AS (
    SELECT c.contact_id, c.listing_id, c.contact_source, c.contact_timestamp,
        h.region, h.property_type, h.price, h.valid_from
    FROM staged_contacts c
    LEFT JOIN listing_history h
      ON c.listing_id = h.listing_id AND h.valid_from <= c.contact_timestamp
     AND (h.valid_to IS NULL OR c.contact_timestamp < h.valid_to)
)
, as_was_events AS (
    -- A version counts on the days that its listing was active and the version held.
    SELECT CAST(unnest(generate_series(
            greatest(h.created_at, CAST(h.valid_from AS DATE), e.min_metric_date),
            least(h.updated_at + 30, CAST(h.valid_to AS DATE) - 1, e.max_metric_date), INTERVAL 1 DAY)) AS DATE) AS day,
        h.listing_id, CAST(NULL AS VARCHAR) AS contact_id, h.region, h.property_type
    FROM listing_history h, calendar_ends e
    WHERE h.created_at IS NOT NULL AND h.updated_at IS NOT NULL
    UNION ALL
    SELECT CAST(contact_timestamp AS DATE), NULL, contact_id, region, property_type
    FROM leads_as_was WHERE valid_from IS NOT NULL
),
cells AS (
    SELECT day AS metric_date, region, property_type, count(DISTINCT listing_id) AS active_listing_count,
        CASE WHEN region IS NULL OR property_type IS NULL THEN 0 ELSE count(DISTINCT contact_id) END AS leads_count
    FROM as_was_events
    GROUP BY day, region, property_type
    HAVING count(listing_id) > 0
)
SELECT metric_date, region, property_type, active_listing_count, leads_count,
    ((20000 * leads_count + active_listing_count) // (2 * active_listing_count)) / 10000.0 AS leads_per_active_listing
FROM cells
