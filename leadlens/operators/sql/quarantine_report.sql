SELECT g.feed, g.source_code, g.folder_date, g.reasons,
    CAST(count(*) AS BIGINT) AS files, CAST(coalesce(sum(s.lines), 0) AS BIGINT) AS lines
FROM gate_decisions g
JOIN delivery_files f ON f.feed = g.feed AND f.source_code = g.source_code AND f.folder_date = g.folder_date
LEFT JOIN file_line_stats s ON f.file_id = s.file_id
WHERE NOT g.accepted
GROUP BY g.feed, g.source_code, g.folder_date, g.reasons
