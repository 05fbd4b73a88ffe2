SELECT * EXCLUDE (hit, stays) REPLACE (IF(stays, 1, d) AS d),
       hit AND NOT stays AND d IS DISTINCT FROM 1 AS restored
FROM (
    SELECT *, id IN (SELECT id FROM hits) AS hit,
           id IN (SELECT id FROM hits JOIN deactivation_requests USING (request_id)
                  WHERE requested_at::DATE NOT BETWEEN '2017-08-14' AND '2017-08-20') AS stays
    FROM card_ledger
)
