-- uses: silver_flatten
SELECT
    restaurant_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT order_id) AS total_orders, count(*) AS line_count, sum(subtotal) AS revenue
FROM (SELECT *, to_timestamp(floor(epoch(order_timestamp) / 3600) * 3600) AS window_start FROM silver_flatten)
WHERE order_timestamp IS NOT NULL
GROUP BY restaurant_id, window_start
