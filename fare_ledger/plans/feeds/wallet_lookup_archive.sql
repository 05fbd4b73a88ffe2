SELECT file_name, position, credit_wallet_no, tran_type, value_date, amount_text AS credit_value
FROM records
WHERE tran_type = (FROM ride_type) AND credit_wallet_no = 'KT700101'
  AND (fault IS NULL OR fault = 'bad_amount')
