SELECT doc_no, count(*) AS deliveries, count(DISTINCT file_name) AS files,
       count(DISTINCT (value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no))
           AS versions,
       arg_min(file_name, delivery) AS first_file, arg_max(file_name, delivery) AS last_file,
       coalesce(sum(credit_value) FILTER (turn > 1), 0)::DECIMAL(28, 2) AS excess_total
FROM (SELECT *, row_number() OVER (PARTITION BY doc_no ORDER BY delivery) AS turn FROM operations)
WHERE doc_no IS NOT NULL
GROUP BY doc_no HAVING count(*) > 1
