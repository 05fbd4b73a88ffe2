SELECT file_name, position, time_text, value_date FROM records
