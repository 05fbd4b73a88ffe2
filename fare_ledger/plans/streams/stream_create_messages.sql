SELECT DISTINCT id::VARCHAR AS doc_no, date_of AS value_date, price AS credit_value, tran_type,
       debit_wallet_no, credit_wallet_no
FROM ledger WHERE d = 0 AND NOT journaled AND date_of IS NOT NULL
