SELECT id,
       CASE WHEN count(DISTINCT facts) > 1 THEN 'conflict'
            WHEN count(DISTINCT (d, loaded_at)) = 1 THEN 'exact_repeat'
            ELSE 'reloaded' END AS kind,
       count(*) AS row_count, count(DISTINCT facts) AS transactions,
       count(DISTINCT card_num) AS cards, count(*) FILTER (d = 0) AS active_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT *, (date_of, card_num, credit_value, tran_type, debit_wallet_no, credit_wallet_no)
        AS facts
    FROM card_ledger
)
GROUP BY id HAVING count(*) > 1
