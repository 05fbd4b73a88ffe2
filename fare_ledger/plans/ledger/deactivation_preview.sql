SELECT r.request_id,
       CASE WHEN r.card_num IS NULL THEN 'no_card'
            WHEN starts_at IS NULL OR ends_at IS NULL THEN 'bad_date'
            WHEN starts_at > ends_at THEN 'reversed'
            WHEN NOT EXISTS (FROM card_ledger l WHERE l.card_num = r.card_num) THEN 'unknown_card'
            WHEN count(id) = 0 THEN 'no_hits'
            ELSE 'ready' END AS status,
       count(id) AS hit_rows, coalesce(sum(credit_value), 0)::DECIMAL(28, 2) AS hit_total,
       count(*) FILTER (journaled) AS journaled_rows
FROM requests r LEFT JOIN hits h ON h.request_id = r.request_id
GROUP BY r.request_id, r.card_num, starts_at, ends_at
