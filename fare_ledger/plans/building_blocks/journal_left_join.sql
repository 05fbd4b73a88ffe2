SELECT file_name, position, doc_no, batch_cutoff
FROM operations LEFT JOIN message_journal USING (doc_no)
