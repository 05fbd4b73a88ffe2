SELECT u.file_name, u.position, u.doc_no, u.credit_value,
       CASE WHEN u.base_id IS NULL THEN 'no_base_id'
            WHEN u.value_date IS NULL THEN 'no_time'
            WHEN u.card_num IS NULL THEN 'no_card'
            WHEN count(l.id) = 0 THEN 'id_missing'
            WHEN bool_or(l.card_num = u.card_num) THEN 'time_differs'
            WHEN bool_or(l.date_of = u.value_date) THEN 'card_differs'
            ELSE 'both_differ' END AS reason
FROM unmatched u LEFT JOIN card_ledger l ON l.id = u.base_id
GROUP BY u.file_name, u.position, u.doc_no, u.credit_value, u.base_id, u.value_date, u.card_num
