-- uses: decoded_messages
SELECT
    order_id, ordered AS "timestamp", restaurant_id, customer_id, order_type, items, total_amount,
    payment_method, order_status, created AS created_at, "offset", broker_timestamp AS kafka_timestamp
FROM decoded_messages
