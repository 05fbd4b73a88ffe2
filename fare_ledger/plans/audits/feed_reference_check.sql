SELECT batch_cutoff,
       CASE WHEN w.wallet_no IS NULL THEN 'wallet_unknown'
            WHEN (opened_at <= batch_cutoff) IS NOT TRUE THEN 'wallet_not_in_feed'
            WHEN w.holder_id IS NOT NULL AND (registered_at <= batch_cutoff) IS NOT TRUE
            THEN 'client_not_in_feed'
            WHEN closed_at < value_date THEN 'wallet_closed' END AS problem,
       count(*) AS messages, count(DISTINCT card_wallet_no) AS wallet_count,
       coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS total
FROM messages
LEFT JOIN wallets w ON w.wallet_no = card_wallet_no
LEFT JOIN card_holders h ON h.holder_id = w.holder_id
WHERE problem IS NOT NULL
GROUP BY ALL
