WITH RECURSIVE credits AS (
    FROM ledger WHERE date_of IS NOT NULL AND credit_wallet_no IN (SELECT wallet_no FROM wallets)
),
reach(wallet_no, reached_at, is_source) AS (
    SELECT credit_wallet_no, date_of, true FROM credits WHERE d = 1 AND NOT ride
    UNION
    SELECT credit_wallet_no, date_of, false
    FROM reach JOIN credits ON debit_wallet_no = wallet_no AND reached_at <= date_of AND d = 0
)
SELECT wallet_no, min(reached_at) AS reached_at, bool_or(is_source) AS is_source
FROM reach GROUP BY ALL
