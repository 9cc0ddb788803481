SELECT * FROM header_checks
