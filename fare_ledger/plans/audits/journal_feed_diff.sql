SELECT doc_no, value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no,
       count(batch_cutoff) AS journal_rows, count(file_name) AS feed_rows,
       CASE WHEN feed_rows = 0 THEN 'journal_only'
            WHEN journal_rows = 0 THEN 'feed_only'
            ELSE 'count_differs' END AS side
FROM (FROM message_journal UNION ALL BY NAME FROM operations)
GROUP BY doc_no, value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no
HAVING journal_rows <> feed_rows
