SELECT batch_cutoff, count(*) AS messages,
       replace(feed_name, '03_ophist', '01_client') AS client_feed,
       replace(feed_name, '03_ophist', '02_wallet') AS wallet_feed,
       feed_name AS history_feed
FROM messages GROUP BY ALL
