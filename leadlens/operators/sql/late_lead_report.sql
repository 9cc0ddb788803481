, units AS (
    SELECT contact_id, contact_date, CAST(timezone('UTC', min(landed_at)) AS DATE) AS arrival
    FROM staged_contacts
    WHERE contact_id IS NOT NULL AND contact_date IS NOT NULL
    GROUP BY ALL
),
late AS (SELECT contact_date, arrival - contact_date AS lag FROM units WHERE arrival - contact_date > 14)
SELECT contact_date, count(*) AS late_leads, CAST(max(lag) AS INTEGER) AS max_lag_days FROM late GROUP BY ALL
