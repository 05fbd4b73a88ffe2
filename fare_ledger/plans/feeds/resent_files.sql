WITH contents AS (
    SELECT file_name, received_at, count(*) AS operations,
           list_sort(list((doc_no, value_date, credit_value, tran_type, debit_wallet_no,
                  credit_wallet_no)))
               AS content
    FROM operations GROUP BY ALL
),
originals AS (
    SELECT *, first(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name)
                  AS original_file
    FROM contents
)
SELECT o.file_name, original_file, operations, resend.xml_text = original.xml_text AS same_text
FROM originals o
JOIN feed_files resend ON resend.file_name = o.file_name
JOIN feed_files original ON original.file_name = o.original_file
WHERE o.file_name <> original_file
