-- Shared definitions of the staged feeds, current listings, the metric calendar
-- and the daily mart, which counts the listings and leads in one list of market
-- events, for DuckDB over the landed tables. Query files
-- continue this WITH list.
space_separators AS (
    -- Unicode space separators (category Zs)
    SELECT chr(32) || chr(160) || chr(5760)
        || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
        || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8239) || chr(8287) || chr(12288) AS zs
),
listing_text AS (
    SELECT
        trim(r.listing_id, s.zs) AS listing_id,
        lower(trim(r.property_type, s.zs)) AS property_type,
        trim(r.city, s.zs) AS city,
        trim(r.region, s.zs) AS region,
        trim(r.price, s.zs) AS price_text,
        trim(r.created_at, s.zs) AS created_text,
        trim(r.updated_at, s.zs) AS updated_text,
        trim(r.agent_id, s.zs) AS agent_id,
        lower(trim(r.furnished_flag, s.zs)) AS furnished_text,
        r.feed_date, r.file_id, r.landed_at,
        r.listing_id AS raw_listing_id, r.property_type AS raw_property_type, r.city AS raw_city,
        r.region AS raw_region, r.price AS raw_price, r.created_at AS raw_created_at,
        r.updated_at AS raw_updated_at, r.agent_id AS raw_agent_id
    FROM listing_rows r, space_separators s
),
staged_listings_all AS (
    SELECT
        listing_id, property_type, city, region,
        CASE WHEN regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?') THEN
            (CASE WHEN starts_with(price_text, '-') THEN -1 ELSE 1 END)
            * (TRY_CAST(regexp_extract(price_text, '^-?([0-9]+)', 1) AS BIGINT)
               + CASE WHEN regexp_extract(price_text, '\.([0-9])', 1) >= '5' THEN 1 ELSE 0 END)
        END AS price,
        CASE WHEN regexp_full_match(created_text,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
            THEN TRY_CAST(substr(created_text, 1, 10) AS DATE) END AS created_at,
        CASE WHEN regexp_full_match(updated_text,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
            THEN TRY_CAST(substr(updated_text, 1, 10) AS DATE) END AS updated_at,
        agent_id,
        CASE WHEN furnished_text IN ('yes', 'true', '1', 'y') THEN TRUE
             WHEN furnished_text IN ('no', 'false', '0', 'n') THEN FALSE END AS furnished,
        feed_date, file_id, landed_at, price_text, created_text, updated_text,
        raw_listing_id, raw_property_type, raw_city, raw_region, raw_price, raw_created_at, raw_updated_at, raw_agent_id
    FROM listing_text
),
staged_listings AS (
    SELECT listing_id, property_type, city, region, price, created_at, updated_at, agent_id, feed_date, file_id
    FROM staged_listings_all
),
contact_text AS (
    SELECT
        trim(r.contact_id, s.zs) AS contact_id,
        trim(r.listing_id, s.zs) AS listing_id,
        lower(trim(r.contact_source, s.zs)) AS contact_source,
        trim(r.contact_timestamp, s.zs) AS ts_text,
        r.file_id, r.feed_date, r.landed_at,
        r.contact_id AS raw_contact_id, r.listing_id AS raw_listing_id, r.contact_source AS raw_contact_source,
        r.contact_timestamp AS raw_contact_timestamp
    FROM contact_rows r, space_separators s
),
contact_parts AS (
    SELECT *,
        regexp_full_match(ts_text,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?') AS ts_shape,
        substr(ts_text, 12, 2) AS hh, substr(ts_text, 15, 2) AS mi,
        CASE WHEN substr(ts_text, 17, 1) = ':' THEN substr(ts_text, 18, 2) ELSE '00' END AS ss
    FROM contact_text
),
staged_contacts_all AS (
    SELECT
        contact_id, listing_id, contact_source, ts_text,
        raw_contact_id, raw_listing_id, raw_contact_source, raw_contact_timestamp,
        CASE WHEN ts_shape AND hh <= '23' AND mi <= '59' AND ss <= '59'
            THEN TRY_CAST(TRY_CAST(substr(ts_text, 1, 10) AS DATE) || ' ' || hh || ':' || mi || ':' || ss AS TIMESTAMP)
        END AS contact_timestamp,
        CAST(CASE WHEN ts_shape AND hh <= '23' AND mi <= '59' AND ss <= '59'
            THEN TRY_CAST(TRY_CAST(substr(ts_text, 1, 10) AS DATE) || ' ' || hh || ':' || mi || ':' || ss AS TIMESTAMP)
        END AS DATE) AS contact_date,
        file_id, feed_date, landed_at
    FROM contact_parts
),
staged_contacts AS (
    SELECT contact_id, listing_id, contact_source, contact_timestamp, contact_date, file_id, feed_date, landed_at
    FROM staged_contacts_all
),
latest_listing_rows AS (
    SELECT *
    FROM staged_listings_all
    WHERE listing_id IS NOT NULL AND listing_id <> ''
    QUALIFY (feed_date, landed_at) = max((feed_date, landed_at)) OVER (PARTITION BY listing_id)
),
current_listings AS (
    SELECT DISTINCT listing_id, property_type, city, region, price, created_at, updated_at, agent_id, feed_date
    FROM latest_listing_rows
),
calendar_ends AS (
    SELECT min(opens) AS min_metric_date, max(closes) AS max_metric_date
    FROM (
        SELECT created_at AS opens, updated_at AS closes FROM current_listings
        UNION ALL
        SELECT contact_date, contact_date FROM staged_contacts
    )
),
market_events AS (
    -- Everything that happens in the market: a row for each day that a listing is active
    -- (listing_id set), and a row for each lead on a known listing (contact_id set).
    SELECT CAST(unnest(generate_series(created_at, least(updated_at + 30, max_metric_date), INTERVAL 1 DAY)) AS DATE) AS day,
        listing_id, CAST(NULL AS VARCHAR) AS contact_id, region, city, property_type, agent_id
    FROM current_listings, calendar_ends
    WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
    UNION ALL
    SELECT c.contact_date, NULL, c.contact_id, l.region, l.city, l.property_type, l.agent_id
    FROM staged_contacts c JOIN current_listings l USING (listing_id)
),
attributed_leads AS (
    SELECT c.contact_id, c.listing_id, c.contact_date, l.region, l.property_type
    FROM staged_contacts c
    JOIN current_listings l ON c.listing_id = l.listing_id
),
market_cells AS (
    SELECT day AS metric_date, region, property_type, count(DISTINCT listing_id) AS active_listing_count,
        -- Leads meet a cell by equal values, and NULL equals nothing.
        CASE WHEN region IS NULL OR property_type IS NULL THEN 0 ELSE count(DISTINCT contact_id) END AS leads_count
    FROM market_events
    GROUP BY day, region, property_type
    HAVING count(listing_id) > 0
),
leads_mart AS (
    SELECT metric_date, region, property_type, active_listing_count, leads_count,
        ((20000 * leads_count + active_listing_count) // (2 * active_listing_count)) / 10000.0 AS leads_per_active_listing
    FROM market_cells
),
file_line_stats AS (
    SELECT file_id, count(*) AS lines,
        count(*) FILTER (WHERE (price_text IS NOT NULL AND price IS NULL)
            OR (created_text IS NOT NULL AND created_at IS NULL)
            OR (updated_text IS NOT NULL AND updated_at IS NULL)) AS type_failures
    FROM staged_listings_all GROUP BY file_id
    UNION ALL
    SELECT file_id, count(*), count(*) FILTER (WHERE ts_text IS NOT NULL AND contact_timestamp IS NULL)
    FROM staged_contacts_all GROUP BY file_id
),
dated_delivery_files AS (
    SELECT *,
        CASE WHEN regexp_full_match(folder_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(folder_date AS DATE) END
            AS data_date,
        list_transform(string_split(header, ','), lambda x: lower(trim(x))) AS names,
        CASE WHEN feed = 'listings'
            THEN ['listing_id', 'property_type', 'city', 'region', 'price', 'created_at', 'updated_at', 'agent_id']
            ELSE ['contact_id', 'listing_id', 'contact_source', 'contact_timestamp'] END AS mandatory,
        CASE WHEN feed = 'listings' THEN ['furnished_flag'] ELSE CAST([] AS VARCHAR[]) END AS optional
    FROM delivery_files
),
header_checks AS (
    SELECT h.file_id, h.file_path,
        CASE WHEN header IS NULL THEN mandatory
            ELSE list_filter(mandatory, lambda m: NOT list_contains(names, m)) END AS missing_columns,
        CASE WHEN header IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter(names, lambda n: NOT list_contains(mandatory, n) AND NOT list_contains(optional, n)) END
            AS extra_columns,
        CASE WHEN header IS NULL THEN TRUE
            ELSE list_filter(names, lambda n: list_contains(mandatory, n))
               = list_filter(mandatory, lambda m: list_contains(names, m)) END AS in_order,
        CASE WHEN header IS NULL THEN TRUE ELSE header = lower(header) END AS exact_case,
        header IS NULL AS empty_file,
        CAST(coalesce(s.type_failures, 0) AS BIGINT) AS type_failures,
        header IS NOT NULL AND len(list_filter(mandatory, lambda m: NOT list_contains(names, m))) = 0 AS passed
    FROM dated_delivery_files h LEFT JOIN file_line_stats s ON h.file_id = s.file_id
),
delivery_sizes AS (
    SELECT f.feed, f.source_code, f.folder_date, count(*) AS files_seen,
        CAST(coalesce(sum(s.lines), 0) AS BIGINT) AS rows_seen,
        bool_or(coalesce(list_contains(f.names, 'furnished_flag'), FALSE)) AS v2
    FROM dated_delivery_files f LEFT JOIN file_line_stats s ON f.file_id = s.file_id
    GROUP BY ALL
),
latest_controls AS (
    SELECT feed, source_code, split_part(control_path, '/', 2) AS folder_date,
        data_date, schema_version, file_count, row_count
    FROM delivery_controls
    QUALIFY row_number() OVER (PARTITION BY feed, source_code, split_part(control_path, '/', 2)
                               ORDER BY landed_at DESC) = 1
),
manifest_checks AS (
    SELECT
        coalesce(d.feed, c.feed) AS feed,
        coalesce(d.source_code, c.source_code) AS source_code,
        coalesce(d.folder_date, c.folder_date) AS folder_date,
        c.feed IS NOT NULL AS control_found,
        CAST(coalesce(d.files_seen, 0) AS BIGINT) AS files_seen,
        c.file_count AS files_claimed,
        CAST(coalesce(d.rows_seen, 0) AS BIGINT) AS rows_seen,
        c.row_count AS rows_claimed,
        coalesce(c.data_date = coalesce(d.folder_date, c.folder_date), FALSE) AS date_ok,
        coalesce(c.schema_version = CASE WHEN coalesce(d.v2, FALSE) THEN 'v2' ELSE 'v1' END, FALSE) AS version_ok
    FROM delivery_sizes d
    FULL OUTER JOIN latest_controls c
      ON d.feed = c.feed AND d.source_code = c.source_code AND d.folder_date = c.folder_date
),
manifest_verdicts AS (
    SELECT *, control_found AND coalesce(files_claimed = files_seen, FALSE) AND coalesce(rows_claimed = rows_seen, FALSE)
        AND date_ok AND version_ok AS passed
    FROM manifest_checks
),
daily_lines AS (
    SELECT f.feed, f.source_code, f.data_date, coalesce(sum(s.lines), 0) AS line_count
    FROM dated_delivery_files f LEFT JOIN file_line_stats s ON f.file_id = s.file_id
    WHERE f.data_date IS NOT NULL
    GROUP BY ALL
),
sender_spans AS (
    SELECT feed, source_code, min(data_date) AS lo, max(data_date) AS hi
    FROM dated_delivery_files WHERE data_date IS NOT NULL GROUP BY ALL
),
sender_days AS (
    SELECT feed, source_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS data_date
    FROM sender_spans
),
volume_counts AS (
    SELECT c.feed, c.source_code, c.data_date, CAST(coalesce(d.line_count, 0) AS BIGINT) AS line_count,
        lag(CAST(coalesce(d.line_count, 0) AS BIGINT)) OVER (PARTITION BY c.feed, c.source_code ORDER BY c.data_date)
            AS previous_line_count
    FROM sender_days c
    LEFT JOIN daily_lines d ON c.feed = d.feed AND c.source_code = d.source_code AND c.data_date = d.data_date
),
volume_checks AS (
    SELECT *,
        coalesce(line_count > 0 AND (previous_line_count IS NULL OR previous_line_count = 0
            OR abs(line_count - previous_line_count) <= 0.5 * previous_line_count), FALSE) AS passed
    FROM volume_counts
),
gate_inputs AS (
    SELECT f.feed, f.source_code, f.folder_date, any_value(f.data_date) AS data_date,
        bool_and(coalesce(h.passed, FALSE)) AS headers_ok
    FROM dated_delivery_files f LEFT JOIN header_checks h ON f.file_id = h.file_id
    GROUP BY f.feed, f.source_code, f.folder_date
),
gate_decisions AS (
    SELECT g.feed, g.source_code, g.folder_date,
        coalesce(m.passed, FALSE) AND g.headers_ok AND coalesce(v.passed, FALSE) AS accepted,
        list_filter([CASE WHEN NOT coalesce(m.passed, FALSE) THEN 'manifest' END,
                     CASE WHEN NOT g.headers_ok THEN 'headers' END,
                     CASE WHEN NOT coalesce(v.passed, FALSE) THEN 'volume' END], lambda r: r IS NOT NULL) AS reasons
    FROM gate_inputs g
    LEFT JOIN manifest_verdicts m
      ON m.feed = g.feed AND m.source_code = g.source_code AND m.folder_date = g.folder_date
    LEFT JOIN volume_checks v
      ON v.feed = g.feed AND v.source_code = g.source_code AND v.data_date = g.data_date
),
row_contract_lines AS (
    SELECT file_id,
        listing_id IS NULL OR listing_id = '' AS missing_key,
        NOT (listing_id IS NULL OR listing_id = '') AND count(*) OVER (PARTITION BY file_id, listing_id) > 1
            AS duplicate_key,
        FALSE AS bad_timestamp,
        coalesce(property_type NOT IN ('apartment', 'house', 'parking'), TRUE) AS bad_enum,
        coalesce(price < 0, FALSE) AS negative_price
    FROM staged_listings_all
    UNION ALL
    SELECT file_id,
        contact_id IS NULL OR contact_id = '',
        NOT (contact_id IS NULL OR contact_id = '') AND count(*) OVER (PARTITION BY file_id, contact_id) > 1,
        contact_timestamp IS NULL,
        contact_source IS NOT NULL AND contact_source NOT IN ('organic', 'paid', 'partner'),
        FALSE
    FROM staged_contacts_all
),
row_contract_checks AS (
    SELECT file_id, rule, CAST(violations AS BIGINT) AS violations FROM (
        SELECT file_id, 'missing_key' AS rule, count(*) FILTER (WHERE missing_key) AS violations FROM row_contract_lines GROUP BY file_id
        UNION ALL SELECT file_id, 'duplicate_key', count(*) FILTER (WHERE duplicate_key) FROM row_contract_lines GROUP BY file_id
        UNION ALL SELECT file_id, 'bad_timestamp', count(*) FILTER (WHERE bad_timestamp) FROM row_contract_lines GROUP BY file_id
        UNION ALL SELECT file_id, 'bad_enum', count(*) FILTER (WHERE bad_enum) FROM row_contract_lines GROUP BY file_id
        UNION ALL SELECT file_id, 'negative_price', count(*) FILTER (WHERE negative_price) FROM row_contract_lines GROUP BY file_id
    ) WHERE violations > 0
),
sla_firsts AS (
    SELECT feed, source_code, data_date, min(landed_at) AS first_landed_at
    FROM dated_delivery_files WHERE data_date IS NOT NULL GROUP BY ALL
),
sla_checks AS (
    SELECT d.feed, d.source_code, strftime(d.data_date, '%Y-%m-%d') AS folder_date, d.data_date, f.first_landed_at,
        CASE WHEN f.first_landed_at IS NULL THEN 'missing'
             WHEN f.first_landed_at <= timezone(s.time_zone, CAST(d.data_date + 1 AS TIMESTAMP) + to_hours(s.deadline_hour))
                 THEN 'on_time'
             ELSE 'late' END AS status
    FROM sender_days d
    LEFT JOIN sla_firsts f ON d.feed = f.feed AND d.source_code = f.source_code AND d.data_date = f.data_date
    LEFT JOIN feed_sources s ON d.source_code = s.source_code
    UNION ALL
    SELECT feed, source_code, folder_date, CAST(NULL AS DATE), min(landed_at), 'misnamed'
    FROM dated_delivery_files WHERE data_date IS NULL
    GROUP BY feed, source_code, folder_date
)
