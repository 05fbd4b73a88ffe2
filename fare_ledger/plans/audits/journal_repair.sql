SELECT *, 'journal' AS origin, count(*) OVER (PARTITION BY doc_no) - 1 AS dropped_rows
FROM message_journal WHERE doc_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doc_no
    ORDER BY batch_cutoff, value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no
) = 1
UNION ALL
SELECT doc_no, value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no, named_cutoff,
       'feed', 0
FROM operations JOIN archive USING (file_name) ANTI JOIN message_journal USING (doc_no)
WHERE doc_no IS NOT NULL AND named_cutoff IS NOT NULL
QUALIFY delivery = min(delivery) OVER (PARTITION BY doc_no)
