SELECT wallet_no,
       CASE WHEN wallet_no IS NULL THEN 'missing'
            WHEN wallet_no IN (SELECT wallet_no FROM wallets) THEN 'no_card'
            WHEN wallet_no IN (SELECT wallet_no FROM merchants) THEN 'merchant'
            WHEN NOT regexp_full_match(wallet_no, '\d{13}') THEN 'bad_format'
            WHEN list_sum([wallet_no[i]::INT * IF(i % 2 = 0, 3, 1) FOR i IN range(1, 14)]) % 10 <> 0
            THEN 'bad_check_digit'
            ELSE 'unregistered' END AS reason,
       operations, files, total
FROM (
    SELECT card_wallet_no AS wallet_no, count(*) AS operations, count(DISTINCT file_name) AS files,
           coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS total
    FROM operations WHERE card_num IS NULL GROUP BY ALL
)
