SELECT file_name, position, amount_text, credit_value FROM records
