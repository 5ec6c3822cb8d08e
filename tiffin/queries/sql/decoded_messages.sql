-- Every message with the fields of its JSON object, all null if it holds none.
WITH texts AS (
    SELECT * RENAME ("timestamp" AS broker_timestamp), TRY(decode(value)) AS body FROM order_messages
),
objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc FROM texts
)
SELECT
    "partition", "offset", broker_timestamp, value, doc,
    doc ->> 'order_id' AS order_id,
    doc ->> 'timestamp' AS ordered,
    doc ->> 'restaurant_id' AS restaurant_id,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'order_type' AS order_type,
    CASE WHEN json_type(doc, 'items') = 'ARRAY' THEN list_transform(json_extract(doc, '$.items[*]'), lambda item:
        CASE WHEN json_type(item) = 'OBJECT' THEN {
            'item_id': item ->> 'item_id',
            'name': item ->> 'name',
            'category': item ->> 'category',
            'quantity': CASE WHEN json_type(item, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(item ->> 'quantity' AS INTEGER) END,
            'unit_price': CASE WHEN json_type(item, 'unit_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (item ->> 'unit_price')::DOUBLE END,
            'subtotal': CASE WHEN json_type(item, 'subtotal') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (item ->> 'subtotal')::DOUBLE END
        } END)
    END AS items,
    CASE WHEN json_type(doc, 'total_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> 'total_amount')::DOUBLE END AS total_amount,
    doc ->> 'payment_method' AS payment_method,
    doc ->> 'order_status' AS order_status,
    doc ->> 'created_at' AS created
FROM objects
