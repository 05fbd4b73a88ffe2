WITH senders AS (
    SELECT file_name, run_id, exit_code
    FROM feed_files JOIN export_runs ON started_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, run_id DESC) = 1
),
uploads AS (FROM operations JOIN senders USING (file_name))
SELECT file_name, position, run_id, doc_no, credit_value,
       EXISTS (FROM message_journal j WHERE j.doc_no = u.doc_no) AS in_journal,
       EXISTS (FROM uploads c WHERE c.doc_no = u.doc_no AND c.exit_code = 0) AS also_committed
FROM uploads u WHERE exit_code IS DISTINCT FROM 0
