SELECT binding, tran_type, count(*) AS row_count, sum(credit_value)::DECIMAL(28, 2) AS total
FROM (VALUES (1, '0550000017', TIMESTAMP '2017-06-01 00:00:00', 19.00),
             (2, '0550000017', TIMESTAMP '2017-08-31 23:59:59', 0.00),
             (3, '0'' OR ''1''=''1', TIMESTAMP '2017-08-31 23:59:59', 0.00)
     ) AS bindings(binding, card, last_time, minimum)
JOIN card_ledger ON card_num = card
WHERE d = 0 AND date_of BETWEEN '2017-05-01' AND last_time AND credit_value >= minimum
GROUP BY ALL
