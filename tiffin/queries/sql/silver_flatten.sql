-- uses: message_lines
SELECT * EXCLUDE (value, delivery) FROM message_lines
