SELECT feed, feed || '_transport_31082017_235959.xml' AS feed_name,
       TIMESTAMP '2017-08-31 23:59:59' AS cutoff, records, total::DECIMAL(28, 2) AS total
FROM (
    SELECT '01_client' AS feed, count(*) AS records, 0 AS total
    FROM card_holders WHERE registered_at <= TIMESTAMP '2017-08-31 23:59:59'
    UNION ALL
    SELECT '02_wallet', count(*), 0 FROM wallets WHERE opened_at <= TIMESTAMP '2017-08-31 23:59:59'
    UNION ALL
    SELECT '03_ophist', count(*), coalesce(sum(price), 0)
    FROM ledger WHERE d = 0 AND NOT journaled AND date_of <= TIMESTAMP '2017-08-31 23:59:59'
)
