-- uses: revenue_by_restaurant, orders_by_hour, customer_order_patterns
SELECT
    'revenue_by_restaurant' AS table_name, restaurant_id AS group_id, restaurant_name AS name, restaurant_city AS city,
    country, total_orders, total_revenue AS total_value, avg_item_revenue
FROM revenue_by_restaurant
UNION ALL
SELECT 'orders_by_hour', order_hour::VARCHAR, NULL, NULL, NULL, total_orders, NULL, NULL
FROM orders_by_hour
UNION ALL
SELECT 'customer_order_patterns', customer_id, customer_name, customer_city, NULL, total_orders, total_spend, NULL
FROM customer_order_patterns
