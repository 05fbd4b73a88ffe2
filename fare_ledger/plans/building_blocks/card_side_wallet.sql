SELECT doc_no, tran_type, card_wallet_no FROM messages
