-- uses: current_orders
WITH gaps AS (
    SELECT
        customer_id, order_timestamp,
        (epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER history)) / 3.6e9 AS gap
    FROM current_orders
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp)
)
SELECT
    customer_id, count(*) AS total_orders, min(order_timestamp) AS first_order, max(order_timestamp) AS last_order,
    median(gap) AS median_gap_hours, max(gap) AS max_gap_hours
FROM gaps
GROUP BY customer_id
