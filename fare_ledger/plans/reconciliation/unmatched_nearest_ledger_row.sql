SELECT u.file_name, u.position, u.card_num, l.id AS ledger_id, l.date_of AS ledger_date_of,
       date_sub('second', u.value_date, l.date_of) AS offset_seconds
FROM unmatched u
LEFT JOIN (FROM card_ledger WHERE date_of IS NOT NULL) l
       ON l.card_num = IF(u.value_date IS NULL, NULL, u.card_num)
QUALIFY row_number() OVER (
    PARTITION BY u.file_name, u.position
    ORDER BY abs(epoch_us(l.date_of) - epoch_us(u.value_date)), l.date_of, l.id
) = 1
