SELECT id, date_of, card_num, credit_value, journaled,
       coalesce(id IN (SELECT base_id FROM operations), false) AS id_delivered
FROM ledger l
ANTI JOIN operations o ON l.id = o.base_id AND l.date_of = o.value_date AND l.card_num = o.card_num
WHERE d = 0 AND date_of <= '2017-08-27 23:59:59' AND loaded_at <= '2017-08-27 23:59:59'
