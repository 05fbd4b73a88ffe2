SELECT credit_wallet_no, tran_type, strptime(value_date, '%d.%m.%Y %H:%M:%S') AS value_date,
       credit_value
FROM history_text
WHERE feed_name = '03_ophist_transport_03072017_235959.xml'
  AND tran_type = (FROM ride_type) AND credit_wallet_no = 'KT700101'
