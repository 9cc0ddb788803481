, header_columns AS (
    SELECT DISTINCT feed, source_code, data_date, file_id, unnest(names) AS name
    FROM dated_delivery_files WHERE data_date IS NOT NULL AND header IS NOT NULL
),
delivery_headers AS (
    SELECT feed, source_code, data_date, count(DISTINCT file_id) AS files
    FROM dated_delivery_files WHERE data_date IS NOT NULL AND header IS NOT NULL
    GROUP BY ALL
),
delivery_columns AS (
    SELECT d.feed, d.source_code, d.data_date,
        coalesce((SELECT list(name ORDER BY name) FROM (
            SELECT h.name FROM header_columns h
            WHERE h.feed = d.feed AND h.source_code = d.source_code AND h.data_date = d.data_date AND h.name <> ''
            GROUP BY h.name HAVING count(*) = d.files)), CAST([] AS VARCHAR[])) AS names
    FROM delivery_headers d
),
column_changes AS (
    SELECT *, lag(data_date) OVER w AS previous_date, lag(names) OVER w AS previous
    FROM delivery_columns WINDOW w AS (PARTITION BY feed, source_code ORDER BY data_date)
)
SELECT feed, source_code, data_date, previous_date,
    list_filter(names, lambda n: NOT list_contains(previous, n)) AS added_columns,
    list_filter(previous, lambda n: NOT list_contains(names, n)) AS removed_columns
FROM column_changes WHERE previous_date IS NOT NULL AND names <> previous
