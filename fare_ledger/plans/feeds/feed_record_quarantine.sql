SELECT file_name, position, fault AS reason,
       CASE fault WHEN 'repeated_field' THEN repeated
                  WHEN 'bad_time' THEN time_text
                  ELSE amount_text END AS bad_text
FROM records WHERE fault IS NOT NULL
