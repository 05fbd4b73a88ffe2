SELECT batch_cutoff, count(*) AS messages, count(DISTINCT doc_no) AS documents,
       coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS total
FROM (
    SELECT batch_cutoff, doc_no, credit_value FROM message_journal
    UNION ALL
    SELECT TIMESTAMP '2017-08-31 23:59:59', id::VARCHAR, price
    FROM ledger WHERE d = 0 AND NOT journaled AND date_of <= TIMESTAMP '2017-08-31 23:59:59'
)
GROUP BY batch_cutoff
