-- uses: current_orders
SELECT
    order_id, order_timestamp, restaurant_id, customer_id, order_type, payment_method, order_status,
    total_amount, created_at, line_count, amount::DOUBLE AS amount
FROM current_orders
