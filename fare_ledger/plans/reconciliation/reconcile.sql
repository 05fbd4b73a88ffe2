SELECT u.file_name, u.tran_type, u.doc_no, u.value_date, u.credit_value, u.debit_wallet_no,
       u.credit_wallet_no
FROM unmatched u LEFT JOIN message_journal j ON j.doc_no = u.doc_no
ORDER BY ALL NULLS LAST
