SELECT card_num, count(*) AS rides, max(in_week) AS peak_rides,
       first(date_of ORDER BY in_week DESC, date_of) AS peak_end,
       (peak_rides * 19.00)::DECIMAL(28, 2) AS peak_cost
FROM (
    SELECT *, count(*) OVER (PARTITION BY card_num ORDER BY epoch_us(date_of)
                             RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS in_week
    FROM (SELECT DISTINCT id, card_num, date_of FROM ledger
          WHERE d = 0 AND sl_ride AND card_num IS NOT NULL AND date_of IS NOT NULL)
)
GROUP BY card_num
