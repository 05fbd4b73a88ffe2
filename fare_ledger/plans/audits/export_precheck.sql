WITH verdicts AS (
    SELECT journaled,
           date_of IS NULL AS no_time,
           date_of > loaded_at AS time_after_load,
           coalesce(d, -1) NOT IN (0, 1) AS bad_flag,
           credit_value IS NULL AS no_amount,
           credit_value < 0 AS negative_amount,
           t.tran_type IS NULL AS unknown_type,
           debit_wallet_no || credit_wallet_no IS NULL AS no_wallet,
           coalesce(l.card_num <> w.card_num, true) AS card_conflict
    FROM ledger l
    LEFT JOIN wallets w ON w.wallet_no = l.card_wallet_no
    LEFT JOIN tran_types t ON t.tran_type = l.tran_type
)
SELECT rule, count(*) AS checked_rows, count(*) FILTER (fails) AS failing_rows,
       count(*) FILTER (fails AND NOT journaled) AS pending_failing_rows
FROM verdicts UNPIVOT INCLUDE NULLS (fails FOR rule IN (COLUMNS(* EXCLUDE (journaled))))
GROUP BY rule
