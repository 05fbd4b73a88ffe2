SELECT o.file_name, o.position, o.base_id, o.value_date, o.card_num, l.id AS ledger_id, l.d,
       l.credit_value AS ledger_value, l.loaded_at
FROM operations o
LEFT JOIN card_ledger l ON l.id = o.base_id AND l.date_of = o.value_date AND l.card_num = o.card_num
