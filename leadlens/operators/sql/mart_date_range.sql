SELECT min(metric_date) AS min_date, max(metric_date) AS max_date FROM leads_mart
