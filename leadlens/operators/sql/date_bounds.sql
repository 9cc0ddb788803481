SELECT * FROM calendar_ends
