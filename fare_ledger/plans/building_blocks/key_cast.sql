SELECT doc_no, base_id FROM messages
