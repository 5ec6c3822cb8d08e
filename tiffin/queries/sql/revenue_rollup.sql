-- uses: orders_enriched
SELECT
    CASE grouping(country, restaurant_city, restaurant_id)
        WHEN 0 THEN 'restaurant' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'all'
    END AS level,
    country, restaurant_city, restaurant_id,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    sum(subtotal) AS total_revenue
FROM orders_enriched
GROUP BY ROLLUP (country, restaurant_city, restaurant_id)
