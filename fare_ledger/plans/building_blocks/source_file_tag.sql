SELECT file_name, position, received_at, named_cutoff, doc_no
FROM operations JOIN archive USING (file_name, received_at)
