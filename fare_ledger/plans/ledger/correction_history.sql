-- An id goes off as a whole, so the first run that hits it in the given ledger is the one that
-- changes its rows.
WITH claims AS (
    SELECT IF(requested_at < '2017-08-21', 1, 3) AS run_no, id, h.card_num, date_of, request_id,
           run_no = 1 AND requested_at >= '2017-08-14' AS revoked
    FROM hits h JOIN deactivation_requests USING (request_id)
    UNION ALL
    SELECT 2, id, card_num, date_of, NULL, false FROM card_ledger
    WHERE card_num = '0550000017' AND d = 0 AND date_of BETWEEN '2017-05-01' AND '2017-06-01'
),
changed AS (
    SELECT l.*, f.run_no, f.restored
    FROM card_ledger l
    JOIN (SELECT id, min(run_no) AS run_no, bool_and(revoked) AS restored FROM claims GROUP BY id) f
         USING (id)
    WHERE d IS DISTINCT FROM 1
)
SELECT run_no, id, date_of, card_num, credit_value, d AS d_before, 1 AS d_after,
       IF(d = 0 AND EXISTS (FROM claims c WHERE c.run_no = r.run_no AND c.id = r.id
                                            AND c.card_num = r.card_num AND c.date_of = r.date_of),
          'hit', 'collateral') AS kind,
       (SELECT min(request_id) FROM claims c WHERE c.run_no = r.run_no AND c.id = r.id)
           AS request_id
FROM changed r
UNION ALL
SELECT 4, id, date_of, card_num, credit_value, 1, d, 'restored', NULL FROM changed WHERE restored
