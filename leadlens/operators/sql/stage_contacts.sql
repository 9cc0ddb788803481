SELECT * FROM staged_contacts
