SELECT file_name, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM (SELECT file_name, regexp_replace(xml_text, '^\x{FEFF}', '') AS content FROM feed_files)
WHERE content IS NOT NULL
