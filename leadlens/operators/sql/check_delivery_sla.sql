SELECT * FROM sla_checks
