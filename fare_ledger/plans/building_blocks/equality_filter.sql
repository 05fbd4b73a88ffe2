SELECT * FROM card_ledger WHERE tran_type = (FROM ride_type) AND credit_wallet_no = 'KT700101'
