SELECT base_id::VARCHAR AS doc_no, value_date,
       IF(value_date < '2017-06-01', 18.00, 19.00) - billed AS credit_value, tran_type,
       debit_wallet_no, credit_wallet_no, batch_cutoff AS original_cutoff, billed
FROM (
    SELECT base_id, value_date, tran_type, debit_wallet_no, credit_wallet_no, batch_cutoff,
           coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS billed
    FROM (
        SELECT DISTINCT * FROM messages
        WHERE sl_ride AND base_id IS NOT NULL AND value_date IS NOT NULL
        QUALIFY batch_cutoff = min(batch_cutoff)
            OVER (PARTITION BY base_id, value_date, debit_wallet_no, credit_wallet_no)
    )
    GROUP BY ALL
)
WHERE billed <> IF(value_date < '2017-06-01', 18.00, 19.00)
