SELECT '02_wallet_transport_31082017_235959.xml' AS feed_name,
       nullif(regexp_replace(wallet_no, (FROM not_xml), '', 'g'), '') AS wallet_no,
       nullif(regexp_replace(card_num, (FROM not_xml), '', 'g'), '') AS card_num,
       holder_id,
       nullif(regexp_replace(series, (FROM not_xml), '', 'g'), '') AS series,
       opened_at, IF(closed_at > TIMESTAMP '2017-08-31 23:59:59', NULL, closed_at) AS closed_at
FROM wallets WHERE opened_at <= TIMESTAMP '2017-08-31 23:59:59'
