SELECT DISTINCT doc_no, value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no
FROM operations
