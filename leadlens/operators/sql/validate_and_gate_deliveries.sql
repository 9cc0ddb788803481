SELECT c.*
FROM staged_contacts c
JOIN delivery_files f ON c.file_id = f.file_id
JOIN gate_decisions g ON f.feed = g.feed AND f.source_code = g.source_code AND f.folder_date = g.folder_date
WHERE g.accepted
