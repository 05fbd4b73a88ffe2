SELECT file_name, position, doc_no, card_wallet_no, computed_card AS card_num, status
FROM decoded_operations
