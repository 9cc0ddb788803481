, stated_zones AS (
    SELECT feed, source_code, split_part(control_path, '/', 2) AS folder_date, nullif(trim(time_zone), '') AS control_zone
    FROM delivery_controls
    QUALIFY row_number() OVER (PARTITION BY feed, source_code, split_part(control_path, '/', 2)
                               ORDER BY landed_at DESC, nullif(trim(time_zone), '') NULLS LAST) = 1
)
SELECT DISTINCT f.feed, f.source_code, f.folder_date, z.control_zone, nullif(trim(s.time_zone), '') AS declared_zone,
    coalesce(z.control_zone = nullif(trim(s.time_zone), ''), FALSE) AS passed
FROM delivery_files f
LEFT JOIN stated_zones z USING (feed, source_code, folder_date)
LEFT JOIN feed_sources s ON f.source_code = s.source_code
