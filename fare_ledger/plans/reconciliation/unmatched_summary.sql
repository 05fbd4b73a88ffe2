SELECT u.file_name, u.tran_type, count(*) AS cnt, sum(u.credit_value)::DECIMAL(28, 2) AS total,
       count(DISTINCT u.position) AS operations
FROM unmatched u LEFT JOIN message_journal j ON j.doc_no = u.doc_no
GROUP BY ALL
