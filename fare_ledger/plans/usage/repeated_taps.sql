WITH taps AS (
    SELECT card_num, credit_wallet_no, date_of, id, max(credit_value) AS amount,
           (date_of - lag(date_of)
               OVER (PARTITION BY card_num, credit_wallet_no ORDER BY date_of, id)
            <= INTERVAL 60 SECOND) IS NOT TRUE AS opens
    FROM ledger
    WHERE d = 0 AND ride AND card_num IS NOT NULL AND credit_wallet_no IS NOT NULL
      AND date_of IS NOT NULL
    GROUP BY card_num, credit_wallet_no, date_of, id
)
SELECT card_num, credit_wallet_no, min(date_of) AS started_at, max(date_of) AS ended_at,
       min(id) FILTER (opens) AS first_id, count(*) AS taps,
       coalesce(sum(amount) FILTER (NOT opens), 0)::DECIMAL(28, 2) AS excess_total
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY card_num, credit_wallet_no ORDER BY date_of, id)
                  AS burst
    FROM taps
)
GROUP BY card_num, credit_wallet_no, burst HAVING count(*) > 1
