, sla_months AS (
    SELECT feed, source_code, CAST(date_trunc('month', data_date) AS DATE) AS month,
        count(*) FILTER (WHERE status = 'late') AS late, count(*) FILTER (WHERE status = 'missing') AS missing
    FROM sla_checks WHERE data_date IS NOT NULL GROUP BY ALL
),
gate_months AS (
    SELECT g.feed, g.source_code, CAST(date_trunc('month', i.data_date) AS DATE) AS month,
        count(*) AS deliveries, count(*) FILTER (WHERE g.accepted) AS accepted
    FROM gate_decisions g
    JOIN gate_inputs i ON g.feed = i.feed AND g.source_code = i.source_code AND g.folder_date = i.folder_date
    WHERE i.data_date IS NOT NULL GROUP BY ALL
),
violation_months AS (
    SELECT f.feed, f.source_code, CAST(date_trunc('month', f.data_date) AS DATE) AS month, sum(r.violations) AS violations
    FROM dated_delivery_files f JOIN row_contract_checks r ON f.file_id = r.file_id
    WHERE f.data_date IS NOT NULL GROUP BY ALL
)
SELECT s.feed, s.source_code, s.month,
    CAST(coalesce(g.deliveries, 0) AS BIGINT) AS deliveries, CAST(coalesce(g.accepted, 0) AS BIGINT) AS accepted,
    CAST(s.late AS BIGINT) AS late, CAST(s.missing AS BIGINT) AS missing,
    CAST(coalesce(v.violations, 0) AS BIGINT) AS violations
FROM sla_months s
LEFT JOIN gate_months g ON s.feed = g.feed AND s.source_code = g.source_code AND s.month = g.month
LEFT JOIN violation_months v ON s.feed = v.feed AND s.source_code = v.source_code AND s.month = v.month
