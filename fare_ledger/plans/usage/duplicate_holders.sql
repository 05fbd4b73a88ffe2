WITH RECURSIVE traits AS (
    SELECT holder_id, birth_date, regexp_replace(phone, '\D', '', 'g') AS digits,
           nullif(regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g'), '') AS name_key
    FROM card_holders
),
links AS (
    SELECT a.holder_id AS one, b.holder_id AS other
    FROM traits a JOIN traits b USING (digits) WHERE trim(digits, '0') <> ''
    UNION
    SELECT a.holder_id, b.holder_id FROM traits a JOIN traits b USING (name_key, birth_date)
),
reach(holder_id, reached) AS (
    SELECT holder_id, holder_id FROM card_holders
    UNION
    SELECT holder_id, other FROM reach JOIN links ON one = reached
)
SELECT holder_id, min(reached) AS person_id, count(*) AS registrations FROM reach GROUP BY holder_id
