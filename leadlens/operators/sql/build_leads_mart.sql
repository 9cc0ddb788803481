SELECT * FROM leads_mart
