SELECT doc_no, nullif(base_no, '') AS base_doc_no FROM messages
