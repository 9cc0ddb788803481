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
, current_counts AS (
    SELECT contact_date, region, count(DISTINCT contact_id) AS leads_current
    FROM attributed_leads WHERE contact_id IS NOT NULL AND contact_date IS NOT NULL GROUP BY ALL
),
as_was_counts AS (
    SELECT CAST(contact_timestamp AS DATE) AS contact_date, region, count(DISTINCT contact_id) AS leads_as_was
    FROM leads_as_was WHERE valid_from IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT coalesce(a.contact_date, b.contact_date) AS contact_date,
        CASE WHEN a.contact_date IS NOT NULL THEN a.region ELSE b.region END AS region,
        CAST(coalesce(a.leads_current, 0) AS BIGINT) AS leads_current,
        CAST(coalesce(b.leads_as_was, 0) AS BIGINT) AS leads_as_was
    FROM current_counts a
    FULL OUTER JOIN as_was_counts b
      ON a.contact_date IS NOT DISTINCT FROM b.contact_date AND a.region IS NOT DISTINCT FROM b.region
)
SELECT * FROM compared WHERE leads_current <> leads_as_was
