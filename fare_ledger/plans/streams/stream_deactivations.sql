SELECT card_num, count(*) AS row_count, count(*) FILTER (flag = 0) AS active_rows,
       count(*) FILTER (flag = 1) AS deactivated_rows,
       count(*) FILTER (flag IS DISTINCT FROM d) AS changed_rows
FROM (SELECT *, IF(id IN (SELECT id FROM hits), 1, d) AS flag FROM card_ledger)
GROUP BY card_num
