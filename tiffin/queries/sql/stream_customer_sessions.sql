-- uses: timed_messages
WITH paused AS (
    SELECT *, epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER history) >= 3600000000 AS begins
    FROM timed_messages
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS sitting FROM paused
)
SELECT
    customer_id, min(order_timestamp) AS session_start, max(order_timestamp) AS session_end,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT restaurant_id) AS restaurant_count
FROM numbered
GROUP BY customer_id, sitting
