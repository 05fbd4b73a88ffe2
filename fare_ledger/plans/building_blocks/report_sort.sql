SELECT file_name, tran_type, doc_no, value_date, credit_value, debit_wallet_no, credit_wallet_no
FROM operations ORDER BY ALL NULLS LAST
