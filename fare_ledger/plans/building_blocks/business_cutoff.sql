SELECT id, loaded_at, loaded_at::DATE - INTERVAL 1 SECOND AS cutoff FROM card_ledger
