SELECT date_of::DATE AS value_day, count(*) AS row_count, count(*) FILTER (d = 0) AS active_rows,
       count(*) FILTER (loaded_at::DATE > date_of::DATE) AS late_rows,
       coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS total
FROM card_ledger GROUP BY ALL
