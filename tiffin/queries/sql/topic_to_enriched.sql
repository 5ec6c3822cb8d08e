-- uses: silver_flatten, orders_enriched
SELECT 'orders_raw' AS table_name, count(*) AS row_count, NULL AS distinct_orders, NULL AS total_subtotal
FROM order_messages
UNION ALL
SELECT 'orders_silver', count(*), count(DISTINCT order_id), sum(subtotal) FROM silver_flatten
UNION ALL
SELECT 'orders_enriched', count(*), count(DISTINCT order_id), sum(subtotal) FROM orders_enriched
