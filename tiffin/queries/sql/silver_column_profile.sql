-- uses: silver_flatten
WITH cells AS (
    SELECT column_name, text FROM silver_flatten UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        order_id, restaurant_id, customer_id, order_type, item_id, item_name, item_category,
        payment_method, order_status
    ))
    UNION ALL BY NAME
    SELECT column_name, number FROM silver_flatten
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (quantity, unit_price, subtotal, total_amount, "offset"))
    UNION ALL BY NAME
    SELECT column_name, instant FROM silver_flatten
    UNPIVOT INCLUDE NULLS (instant FOR column_name IN (order_timestamp, created_at))
),
names AS (
    SELECT unnest([
        'order_id', 'order_timestamp', 'restaurant_id', 'customer_id', 'order_type', 'item_id', 'item_name',
        'item_category', 'quantity', 'unit_price', 'subtotal', 'total_amount', 'payment_method', 'order_status',
        'created_at', 'offset'
    ]) AS name
)
SELECT
    name AS column_name, count(cells.column_name) AS row_count,
    row_count - count(text) - count(number) - count(instant) AS null_count,
    count(*) FILTER (text = '' OR text <> trim(text, ' ')) AS untidy_count, max(length(text))::INTEGER AS max_length,
    min(number) AS min_number, max(number) AS max_number, min(instant) AS min_time, max(instant) AS max_time
FROM names LEFT JOIN cells ON cells.column_name = name
GROUP BY name
