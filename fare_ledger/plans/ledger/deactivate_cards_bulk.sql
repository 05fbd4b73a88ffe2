SELECT * EXCLUDE (hit) REPLACE (IF(hit, 1, d) AS d), hit AND d IS DISTINCT FROM 1 AS changed
FROM (SELECT *, id IN (SELECT id FROM hits) AS hit FROM card_ledger)
