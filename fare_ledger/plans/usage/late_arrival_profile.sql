SELECT credit_wallet_no,
       CASE WHEN delay > 7 THEN 'over_7' WHEN delay > 1 THEN '2_to_7' WHEN delay = 1 THEN 'next_day'
            WHEN delay = 0 THEN 'same_day' ELSE 'negative' END AS band,
       merchant_name, count(*) AS rides, coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS total,
       count(*) / sum(count(*)) OVER (PARTITION BY credit_wallet_no) AS share
FROM (SELECT *, loaded_at::DATE - date_of::DATE AS delay FROM ledger)
LEFT JOIN merchants ON wallet_no = credit_wallet_no
WHERE d = 0 AND ride AND date_of IS NOT NULL
GROUP BY credit_wallet_no, band, merchant_name
