SELECT DISTINCT doc_no, value_date, -credit_value AS credit_value, tran_type, debit_wallet_no,
       credit_wallet_no, batch_cutoff AS original_cutoff
FROM messages
WHERE EXISTS (FROM card_ledger WHERE id = base_id AND d = 1)
  AND NOT EXISTS (FROM card_ledger WHERE id = base_id AND d = 0)
