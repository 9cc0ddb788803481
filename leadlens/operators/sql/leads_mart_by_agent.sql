, cells AS (
    SELECT day AS metric_date, agent_id, count(DISTINCT listing_id) AS active_listing_count,
        -- Leads meet a cell by equal values, and NULL equals nothing.
        CASE WHEN agent_id IS NULL THEN 0 ELSE count(DISTINCT contact_id) END AS leads_count
    FROM market_events
    GROUP BY day, agent_id
    HAVING count(listing_id) > 0
)
SELECT metric_date, agent_id, active_listing_count, leads_count,
    ((20000 * leads_count + active_listing_count) // (2 * active_listing_count)) / 10000.0 AS leads_per_active_listing
FROM cells
