-- uses: message_lines
-- The lines of one delivery of each distinct message. Any copy may supply the offset, so it is left out.
SELECT * EXCLUDE ("offset", value, delivery)
FROM message_lines
QUALIFY delivery = min(delivery) OVER (PARTITION BY value)
