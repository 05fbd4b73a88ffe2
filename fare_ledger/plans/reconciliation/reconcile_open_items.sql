SELECT o.file_name, o.position, o.doc_no, o.received_at AS opened_at,
       min(l.loaded_at) AS cleared_at,
       (coalesce(cleared_at::DATE, DATE '2017-09-01') - opened_at::DATE)::INT AS days_open
FROM operations o
LEFT JOIN card_ledger l ON l.id = o.base_id AND l.date_of = o.value_date AND l.card_num = o.card_num
GROUP BY o.file_name, o.position, o.doc_no, o.received_at
HAVING count(*) FILTER (l.loaded_at <= o.received_at) = 0
