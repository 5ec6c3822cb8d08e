-- uses: silver_flatten
SELECT hour(order_timestamp AT TIME ZONE 'UTC')::INTEGER AS order_hour, count(DISTINCT order_id) AS total_orders
FROM silver_flatten
GROUP BY ALL
