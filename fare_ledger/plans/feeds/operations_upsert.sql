SELECT doc_no, value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no, file_name,
       count(*) OVER document AS deliveries, min(received_at) OVER document AS first_received_at
FROM operations WHERE doc_no IS NOT NULL
WINDOW document AS (PARTITION BY doc_no)
QUALIFY delivery = max(delivery) OVER document
