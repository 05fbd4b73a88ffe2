-- The terms that the queries' SQL shares. DuckDB has no XML parser, so documents are read with
-- patterns. These cover the layouts and kinds of damage seen in the archive, not all of XML.
WITH archive AS (
    SELECT file_name, received_at,
           try_strptime(regexp_extract(split_part(file_name, '03_ophist_transport_', 2),
                                       '^\d{8}_\d{6}'), '%d%m%Y_%H%M%S') AS named_cutoff,
           regexp_replace(xml_text, '(?s)^\x{FEFF}|<\?xml\s.*?\?>|<!--.*?-->', '', 'g') AS body,
           regexp_extract(body, '^\s*<(\w+)', 1) AS root,
           CASE WHEN xml_text IS NULL THEN 'absent'
                WHEN xml_text = '' THEN 'zero_length'
                WHEN NOT regexp_matches(body, '^\s*<\w+/>\s*$')
                 AND (root = '' OR root <> regexp_extract(body, '</(\w+)>\s*$', 1)) THEN 'malformed'
                WHEN contains(regexp_replace(body, '&(amp|lt|gt|quot|apos|#\d+);', '', 'g'), '&')
                THEN 'malformed'
                WHEN root <> 'LIST' THEN 'wrong_root'
                ELSE 'readable' END AS file_status
    FROM feed_files
),
record_markup AS (
    SELECT file_name, received_at, unnest(found) AS markup,
           generate_subscripts(found, 1)::BIGINT AS position
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(body, '(?s)<HELD>.*?</HELD>', '', 'g'),
                                     '(?s)<OPER/>|<OPER[ >].*?</OPER>') AS found
        FROM archive WHERE file_status = 'readable'
    )
),
field_texts AS (
    SELECT file_name, received_at, position, tag,
           len(split(markup, '<' || tag || '>')) + len(split(markup, '<' || tag || '/>')) - 2
               AS occurrences,
           split_part(split_part(markup, '<' || tag || '>', 2), '</' || tag || '>', 1) AS spelled,
           CASE WHEN occurrences <> 1 OR spelled = '' THEN NULL
                WHEN NOT regexp_matches(spelled, '[<&]') THEN spelled
                ELSE array_to_string([
                    CASE WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
                         WHEN piece LIKE '<![CDATA[%' THEN piece[10:-4]
                         WHEN piece = '&amp;' THEN '&' WHEN piece = '&lt;' THEN '<'
                         WHEN piece = '&gt;' THEN '>' WHEN piece = '&quot;' THEN '"'
                         WHEN piece = '&apos;' THEN '''' ELSE piece END
                    FOR piece IN regexp_extract_all(spelled, '(?s)<!\[CDATA\[.*?]]>|&.+?;|[^<&]+')
                ], '') END AS content
    FROM (
        SELECT *, unnest(['DOCNO', 'VALUEDATE', 'CREDITVALUE', 'TRANTYPE', 'DEBITWALLETNO',
                          'CREDITWALLETNO']) AS tag
        FROM record_markup
    )
),
records AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d\d?\.\d\d?\.\d{4}( \d\d?:\d\d?:\d\d?)?')
                THEN try_strptime(time_text, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y']) END AS value_date,
           CASE WHEN regexp_full_match(amount_text, '-?\d{0,16}(\.\d\d?)?')
                 AND regexp_matches(amount_text, '\d')
                THEN amount_text::DECIMAL(18, 2) END AS credit_value,
           CASE WHEN repeated IS NOT NULL THEN 'repeated_field'
                WHEN time_text IS NOT NULL AND value_date IS NULL THEN 'bad_time'
                WHEN amount_text IS NOT NULL AND credit_value IS NULL THEN 'bad_amount' END AS fault
    FROM (
        SELECT file_name, received_at, position,
               max(content) FILTER (tag = 'DOCNO') AS doc_no,
               max(content) FILTER (tag = 'VALUEDATE') AS time_text,
               max(content) FILTER (tag = 'CREDITVALUE') AS amount_text,
               max(content) FILTER (tag = 'TRANTYPE') AS tran_type,
               max(content) FILTER (tag = 'DEBITWALLETNO') AS debit_wallet_no,
               max(content) FILTER (tag = 'CREDITWALLETNO') AS credit_wallet_no,
               min(tag) FILTER (occurrences > 1) AS repeated
        FROM field_texts GROUP BY ALL
    )
),
ride_type AS (SELECT '7c1d5e02-3b6a-4f48-9a10-52e8c4d7b903'),
sl_wallets AS (SELECT wallet_no FROM wallets WHERE series = 'SL'),
operations AS (
    SELECT o.*, w.card_num
    FROM (
        SELECT *,
               IF(contains(doc_no, '_'), doc_no[:-3], doc_no) AS base_no,
               try_cast(regexp_extract(base_no, '^-?\d+$') AS BIGINT) AS base_id,
               IF(tran_type = (FROM ride_type), debit_wallet_no, credit_wallet_no)
                   AS card_wallet_no,
               row_number() OVER (ORDER BY received_at, file_name, position) AS delivery
        FROM records WHERE fault IS NULL
    ) o
    LEFT JOIN wallets w ON w.wallet_no = o.card_wallet_no
),
decoded_operations AS (
    SELECT *, card_wallet_no AS ean,
           CASE WHEN ean IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(ean, '\d{13}') THEN 'bad_format'
                WHEN list_sum([ean[i]::INT * IF(i % 2 = 0, 3, 1) FOR i IN range(1, 14)]) % 10 <> 0
                THEN 'bad_check_digit'
                WHEN ean[:2] NOT IN ('20', '21') THEN 'unknown_layout'
                ELSE 'decoded' END AS status,
           IF(status = 'decoded', IF(ean[:2] = '20', ean[2:11], ean[3:12]), NULL) AS computed_card
    FROM operations
),
messages AS (
    SELECT *,
           IF(contains(doc_no, '_'), doc_no[:-3], doc_no) AS base_no,
           try_cast(regexp_extract(base_no, '^-?\d+$') AS BIGINT) AS base_id,
           coalesce(ride AND debit_wallet_no IN (FROM sl_wallets), false) AS sl_ride,
           IF(ride, debit_wallet_no, credit_wallet_no) AS card_wallet_no,
           strftime(batch_cutoff, '03_ophist_transport_%d%m%Y_%H%M%S.xml') AS feed_name
    FROM (SELECT *, tran_type IS NOT DISTINCT FROM (FROM ride_type) AS ride FROM message_journal)
),
not_xml AS (SELECT '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]'),
history_text AS (
    SELECT feed_name,
           nullif(regexp_replace(doc_no, (FROM not_xml), '', 'g'), '') AS doc_no,
           strftime(value_date, '%d.%m.%Y %H:%M:%S') AS value_date,
           credit_value::VARCHAR AS credit_value,
           nullif(regexp_replace(tran_type, (FROM not_xml), '', 'g'), '') AS tran_type,
           nullif(regexp_replace(debit_wallet_no, (FROM not_xml), '', 'g'), '') AS debit_wallet_no,
           nullif(regexp_replace(credit_wallet_no, (FROM not_xml), '', 'g'), '') AS credit_wallet_no
    FROM messages
),
ledger AS (
    SELECT *,
           coalesce(ride AND debit_wallet_no IN (FROM sl_wallets), false) AS sl_ride,
           IF(ride, debit_wallet_no, credit_wallet_no) AS card_wallet_no,
           IF(ride AND debit_wallet_no IN (FROM sl_wallets), 19.00, credit_value) AS price,
           coalesce(id IN (SELECT base_id FROM messages), false) AS journaled
    FROM (SELECT *, tran_type IS NOT DISTINCT FROM (FROM ride_type) AS ride FROM card_ledger)
),
unmatched AS (
    SELECT * FROM operations o
    ANTI JOIN card_ledger l
           ON l.id = o.base_id AND l.date_of = o.value_date AND l.card_num = o.card_num
),
requests AS (
    SELECT DISTINCT request_id, card_num, ends[1] AS starts_at, ends[2] AS ends_at
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(typed, '\d\d?\.\d\d?\.\d{4}( \d\d?:\d\d?:\d\d?)?')
                 THEN try_strptime(typed, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y']) END
            FOR typed IN [date_from, date_to]
        ] AS ends
        FROM deactivation_requests
    )
),
hits AS (
    SELECT r.request_id, l.*
    FROM requests r
    JOIN ledger l ON l.card_num = r.card_num AND l.date_of BETWEEN r.starts_at AND r.ends_at
    WHERE l.d = 0
)
