SELECT CASE grouping(wallet_no, ride_month) WHEN 0 THEN 'month' WHEN 1 THEN 'carrier' ELSE 'all' END
           AS level,
       wallet_no, ride_month, count(*) AS rides, count(*) FILTER (sl_ride) AS sl_rides,
       coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS ledger_total,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS payable
FROM (
    SELECT DISTINCT * EXCLUDE (loaded_at), date_trunc('month', date_of)::DATE AS ride_month
    FROM ledger JOIN merchants ON wallet_no = credit_wallet_no
    WHERE d = 0 AND ride AND date_of IS NOT NULL AND merchant_kind = 'carrier'
)
GROUP BY ROLLUP (wallet_no, ride_month)
