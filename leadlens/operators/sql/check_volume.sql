SELECT * FROM volume_checks
