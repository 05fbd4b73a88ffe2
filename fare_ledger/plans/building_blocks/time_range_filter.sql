SELECT * FROM card_ledger WHERE date_of BETWEEN '2017-05-01' AND '2017-06-01'
