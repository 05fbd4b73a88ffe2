SELECT doc_no, tran_type, card_wallet_no, card_num
FROM messages LEFT JOIN wallets ON wallet_no = card_wallet_no
