SELECT DISTINCT id, loaded_at, loaded_at + INTERVAL 48 HOUR AS deadline
FROM card_ledger
WHERE d = 0 AND deadline < (SELECT max(batch_cutoff) FROM message_journal)
  AND NOT EXISTS (
      FROM messages
      WHERE base_id = id
        AND batch_cutoff BETWEEN loaded_at - INTERVAL 24 HOUR AND loaded_at + INTERVAL 48 HOUR
  )
