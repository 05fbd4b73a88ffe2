WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex_digest,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       -- Five hexadecimal digits make four of the base32 alphabet.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex_digest, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) % 32]
           FOR n IN range(32)], '') AS payload_digest,
       IF(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
       IF(page_id IS DISTINCT FROM response_id, response_id, NULL) AS refers_to
FROM payloads
