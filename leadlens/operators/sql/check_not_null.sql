SELECT * FROM staged_contacts WHERE contact_timestamp IS NULL
