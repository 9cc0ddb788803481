SELECT * FROM row_contract_checks
