-- uses: orders_enriched
SELECT customer_id, customer_name, customer_city, count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_spend
FROM orders_enriched
GROUP BY ALL
