SELECT * EXCLUDE (feed_name) FROM history_text
