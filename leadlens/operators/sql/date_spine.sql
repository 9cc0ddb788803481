SELECT CAST(unnest(generate_series(min_metric_date, max_metric_date, INTERVAL 1 DAY)) AS DATE) AS metric_date FROM calendar_ends
