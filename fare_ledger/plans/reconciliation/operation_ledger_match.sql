SELECT o.file_name, o.position, o.doc_no, contains(o.doc_no, '_') AS has_suffix, o.base_id,
       o.card_wallet_no, o.card_num, coalesce(j.journaled, 0) AS journal_rows,
       count(l.id) AS ledger_rows, count(l.id) FILTER (l.d = 0) AS active_ledger_rows
FROM operations o
LEFT JOIN (SELECT doc_no, count(*) AS journaled FROM message_journal GROUP BY ALL) j
       ON j.doc_no = o.doc_no
LEFT JOIN card_ledger l ON l.id = o.base_id AND l.date_of = o.value_date AND l.card_num = o.card_num
GROUP BY ALL
