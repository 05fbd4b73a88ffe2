SELECT * FROM history_text
