-- The daily run's mart is the mart over the rows of accepted deliveries; the
-- definitions over admitted rows are appended by the loader.
SELECT * FROM leads_mart_admitted
