SELECT * FROM manifest_verdicts
