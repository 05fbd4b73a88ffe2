SELECT id::VARCHAR AS doc_no, date_of AS value_date, price AS credit_value, tran_type,
       debit_wallet_no, credit_wallet_no,
       TIMESTAMP '2017-08-31 23:59:59' AS batch_cutoff
FROM ledger WHERE d = 0 AND NOT journaled AND date_of <= batch_cutoff
