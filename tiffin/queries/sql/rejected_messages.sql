-- uses: decoded_messages
SELECT
    "partition", "offset", broker_timestamp, value, order_id,
    CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN order_id IS NULL THEN 'no_order_id'
        ELSE 'no_items'
    END AS reason
FROM decoded_messages
WHERE order_id IS NULL OR coalesce(len(items), 0) = 0
