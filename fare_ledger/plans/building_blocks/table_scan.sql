SELECT * FROM card_ledger
