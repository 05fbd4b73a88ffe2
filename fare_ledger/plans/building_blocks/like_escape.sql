SELECT * FROM message_journal WHERE strpos(doc_no, '_') > 0
