SELECT file_name, position, doc_no, time_text AS value_date, amount_text AS credit_value, tran_type,
       debit_wallet_no, credit_wallet_no, repeated IS NOT NULL AS repeated_field
FROM records
