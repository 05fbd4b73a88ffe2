SELECT l.id, l.date_of, l.card_num, l.d, l.credit_value, causes.request_id
FROM card_ledger l JOIN (SELECT id, min(request_id) AS request_id
FROM hits GROUP BY id) causes USING (id)
WHERE l.d IS DISTINCT FROM 1
  AND NOT EXISTS (FROM requests r
                  WHERE l.d = 0
                    AND r.card_num = l.card_num AND l.date_of BETWEEN starts_at AND ends_at)
