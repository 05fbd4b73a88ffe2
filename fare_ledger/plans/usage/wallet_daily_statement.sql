WITH booked AS (
    SELECT DISTINCT * EXCLUDE (batch_cutoff) FROM message_journal
    WHERE value_date IS NOT NULL AND credit_value IS NOT NULL
),
wallet_days AS (
    SELECT wallet_no, value_date::DATE AS value_day, count(*) AS entries,
           sum(credit)::DECIMAL(28, 2) AS credited, sum(debit)::DECIMAL(28, 2) AS debited
    FROM (
        SELECT credit_wallet_no AS wallet_no, value_date, credit_value AS credit, 0 AS debit
        FROM booked
        UNION ALL SELECT debit_wallet_no, value_date, 0, credit_value FROM booked
    )
    WHERE wallet_no IS NOT NULL GROUP BY ALL
)
SELECT *, sum(credited - debited) OVER (PARTITION BY wallet_no ORDER BY value_day)::DECIMAL(28, 2)
              AS balance
FROM wallet_days
