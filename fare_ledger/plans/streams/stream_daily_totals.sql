SELECT date_of::DATE AS value_day, credit_wallet_no, count(*) AS rides,
       coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS total,
       count(*) FILTER (loaded_at::DATE > date_of::DATE) AS late_rides,
       max(loaded_at) AS last_loaded_at
FROM ledger WHERE d = 0 AND ride AND date_of IS NOT NULL GROUP BY ALL
