-- uses: decoded_messages
WITH objects AS (
    SELECT doc, broker_timestamp, [
        'order_id', 'timestamp', 'restaurant_id', 'customer_id', 'order_type',
        'items', 'total_amount', 'payment_method', 'order_status', 'created_at'
    ] AS declared
    FROM decoded_messages
    WHERE doc IS NOT NULL
),
fields AS (
    SELECT *, unnest(list_distinct(declared || json_keys(doc))) AS field_name FROM objects
)
SELECT
    field_name,
    CASE coalesce(json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), 'MISSING')
        WHEN 'MISSING' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_kind,
    list_contains(declared, field_name) AS is_declared,
    count(*) AS message_count, min(broker_timestamp) AS first_seen, max(broker_timestamp) AS last_seen
FROM fields
GROUP BY ALL
