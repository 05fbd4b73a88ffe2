WITH booked AS (
    FROM operations WHERE doc_no IS NOT NULL
    QUALIFY delivery = max(delivery) OVER (PARTITION BY doc_no)
)
SELECT wallet_no, count(*) AS entries, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credited,
       coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debited,
       (credited - debited)::DECIMAL(28, 2) AS balance
FROM (
    SELECT credit_wallet_no AS wallet_no, credit_value AS credit, 0 AS debit FROM booked
    UNION ALL SELECT debit_wallet_no, 0, credit_value FROM booked
)
WHERE wallet_no IS NOT NULL GROUP BY wallet_no
