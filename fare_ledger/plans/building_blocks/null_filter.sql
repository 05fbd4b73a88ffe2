SELECT file_name, position, base_id, value_date, card_num, NULL::BIGINT AS ledger_id,
       NULL::INT AS d,
       NULL::DECIMAL(18, 2) AS ledger_value, NULL::TIMESTAMP AS loaded_at
FROM unmatched
