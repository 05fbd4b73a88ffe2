SELECT feed_name, doc_no, value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no
FROM (SELECT DISTINCT * FROM messages WHERE doc_no IS NOT NULL) ANTI JOIN operations USING (doc_no)
