SELECT '01_client_transport_31082017_235959.xml' AS feed_name, holder_id,
       nullif(regexp_replace(full_name, (FROM not_xml), '', 'g'), '') AS full_name,
       birth_date,
       nullif(regexp_replace(phone, (FROM not_xml), '', 'g'), '') AS phone,
       nullif(regexp_replace(category, (FROM not_xml), '', 'g'), '') AS category,
       nullif(regexp_replace(address, (FROM not_xml), '', 'g'), '') AS address,
       registered_at
FROM card_holders WHERE registered_at <= TIMESTAMP '2017-08-31 23:59:59'
