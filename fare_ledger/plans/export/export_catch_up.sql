SELECT id::VARCHAR AS doc_no, date_of AS value_date, price AS credit_value, tran_type,
       debit_wallet_no, credit_wallet_no,
       run_time::DATE - INTERVAL 1 SECOND AS batch_cutoff
FROM (
    SELECT *, unnest(generate_series(TIMESTAMP '2017-08-29 10:00:00',
                                     TIMESTAMP '2017-09-01 10:00:00', INTERVAL 1 DAY)) AS run_time
    FROM ledger WHERE d = 0 AND NOT journaled
)
WHERE loaded_at <= run_time AND date_of <= batch_cutoff
QUALIFY run_time = min(run_time) OVER (PARTITION BY id)
