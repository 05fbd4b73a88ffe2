WITH delivered AS (
    SELECT base_id, value_date, card_num, count(*) AS documents,
           sum(credit_value)::DECIMAL(28, 2) AS delivered_total
    FROM (FROM operations QUALIFY delivery = max(delivery) OVER (PARTITION BY doc_no))
    GROUP BY ALL
)
SELECT l.id, l.date_of, l.card_num, documents, delivered_total, max(l.credit_value) AS ledger_value
FROM delivered o
JOIN ledger l ON l.id = o.base_id AND l.date_of = o.value_date AND l.card_num = o.card_num
GROUP BY ALL
HAVING NOT bool_or(l.sl_ride) AND delivered_total IS DISTINCT FROM ledger_value
