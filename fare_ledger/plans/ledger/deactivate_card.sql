SELECT * REPLACE (
    IF(id IN (SELECT id FROM card_ledger
              WHERE card_num = '0550000017' AND d = 0
                AND date_of BETWEEN '2017-05-01' AND '2017-06-01'), 1, d) AS d
)
FROM card_ledger
