SELECT file_name,
       CASE WHEN file_status <> 'readable' THEN file_status
            WHEN count(position) = 0 THEN 'no_records'
            WHEN count(fault) > 0 THEN 'bad_records'
            ELSE 'ok' END AS status,
       count(position) AS records,
       count(fault) AS bad_records,
       coalesce(sum(credit_value) FILTER (fault IS NULL), 0)::DECIMAL(28, 2) AS total,
       min(value_date) FILTER (fault IS NULL) AS first_value_date,
       max(value_date) FILTER (fault IS NULL) AS last_value_date
FROM archive LEFT JOIN records USING (file_name)
GROUP BY file_name, file_status
