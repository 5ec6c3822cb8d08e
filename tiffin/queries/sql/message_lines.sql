-- uses: timed_messages
-- The cleaned lines, each with its message's bytes and a number for that delivery.
SELECT
    order_id, order_timestamp, restaurant_id, customer_id, order_type,
    item.item_id, item.name AS item_name, item.category AS item_category, item.quantity, item.unit_price, item.subtotal,
    total_amount, payment_method, order_status, created_at, "offset", value, delivery
FROM (SELECT *, unnest(items) AS item FROM (SELECT *, row_number() OVER () AS delivery FROM timed_messages))
WHERE order_id IS NOT NULL
