WITH extended_journal AS (
    SELECT batch_cutoff, doc_no, value_date, credit_value, tran_type, debit_wallet_no,
           credit_wallet_no
    FROM message_journal
    UNION ALL
    SELECT TIMESTAMP '2017-08-31 23:59:59' AS cutoff, id::VARCHAR, date_of, price, tran_type,
           debit_wallet_no, credit_wallet_no
    FROM ledger WHERE d = 0 AND NOT journaled AND date_of <= cutoff
)
SELECT nullif(regexp_replace(credit_wallet_no, forbidden, '', 'g'), '') AS wallet_no,
       date_trunc('second', batch_cutoff) AS batch_cutoff,
       nullif(regexp_replace(doc_no, forbidden, '', 'g'), '') AS doc_no,
       nullif(regexp_replace(debit_wallet_no, forbidden, '', 'g'), '') AS debit_wallet_no,
       date_trunc('second', value_date) AS value_date,
       credit_value::DECIMAL(18, 2)::VARCHAR AS credit_value
FROM extended_journal, not_xml AS n(forbidden)
WHERE date_trunc('month', batch_cutoff) = '2017-08-01'
  AND regexp_replace(tran_type, forbidden, '', 'g') = (FROM ride_type)
  AND wallet_no IN (SELECT m.wallet_no FROM merchants m WHERE merchant_kind = 'carrier')
