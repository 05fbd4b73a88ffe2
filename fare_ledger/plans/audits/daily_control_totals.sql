SELECT value_day, tran_type,
       count(*) FILTER (origin = 'ledger') AS ledger_rows,
       coalesce(sum(credit_value) FILTER (origin = 'ledger'), 0)::DECIMAL(28, 2) AS ledger_total,
       count(*) FILTER (origin = 'journal') AS journal_rows,
       coalesce(sum(credit_value) FILTER (origin = 'journal'), 0)::DECIMAL(28, 2) AS journal_total,
       count(*) FILTER (origin = 'feed') AS feed_rows,
       coalesce(sum(credit_value) FILTER (origin = 'feed'), 0)::DECIMAL(28, 2) AS feed_total,
       journal_rows = feed_rows AND journal_total = feed_total AS feed_agrees
FROM (
    SELECT 'ledger' AS origin, date_of::DATE AS value_day, tran_type, credit_value
    FROM card_ledger WHERE d = 0
    UNION ALL SELECT 'journal', value_date::DATE, tran_type, credit_value FROM message_journal
    UNION ALL SELECT 'feed', value_date::DATE, tran_type, credit_value FROM operations
)
GROUP BY value_day, tran_type
