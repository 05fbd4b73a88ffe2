WITH corrected_ids AS (
    SELECT id FROM hits
    UNION
    SELECT id FROM card_ledger
    WHERE card_num = '0550000017' AND d = 0
      AND (date_of BETWEEN '2017-08-28' AND '2017-08-29'
           OR date_of BETWEEN '2017-08-30' AND '2017-08-31')
),
delivered AS (
    SELECT id, date_trunc('second', date_of) AS value_date, price AS credit_value,
           nullif(regexp_replace(tran_type, (FROM not_xml), '', 'g'), '') AS tran_type,
           nullif(regexp_replace(debit_wallet_no, (FROM not_xml), '', 'g'), '') AS debit_wallet_no,
           nullif(regexp_replace(credit_wallet_no, (FROM not_xml), '', 'g'), '') AS credit_wallet_no
    FROM ledger
    WHERE d = 0 AND NOT journaled AND date_of <= '2017-08-31 23:59:59'
      AND id NOT IN (FROM corrected_ids)
)
SELECT '03_ophist_transport_31082017_235959.xml' AS feed_name, o.id::VARCHAR AS doc_no,
       o.* EXCLUDE (id),
       EXISTS (FROM card_ledger l
               WHERE l.id = o.id AND l.date_of = o.value_date AND l.card_num = w.card_num)
           AS matched,
       count(*) OVER (PARTITION BY o.id) AS journal_rows
FROM delivered o
LEFT JOIN wallets w
       ON w.wallet_no = IF(o.tran_type = '7c1d5e02-3b6a-4f48-9a10-52e8c4d7b903',
                           o.debit_wallet_no, o.credit_wallet_no)
