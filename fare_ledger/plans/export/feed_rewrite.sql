SELECT feed_name, count(*) FILTER (kept) AS records,
       coalesce(sum(credit_value) FILTER (kept), 0)::DECIMAL(28, 2) AS total
FROM (
    SELECT *, date_trunc('month', batch_cutoff) <> DATE '2017-08-01'
              OR NOT EXISTS (FROM card_ledger WHERE id = base_id AND d = 1) AS kept
    FROM messages
)
GROUP BY feed_name
