-- uses: orders_enriched
SELECT
    restaurant_id, restaurant_name, restaurant_city, country,
    count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue, avg(subtotal) AS avg_item_revenue
FROM orders_enriched
GROUP BY ALL
