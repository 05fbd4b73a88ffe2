SELECT * FROM message_journal WHERE tran_type = (FROM ride_type) AND credit_wallet_no = 'KT700101'
