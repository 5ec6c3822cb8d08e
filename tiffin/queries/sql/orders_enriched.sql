-- uses: silver_flatten
SELECT
    l.restaurant_id, l.item_id, l.customer_id, l.* EXCLUDE (restaurant_id, item_id, customer_id),
    c.name AS customer_name, c.city AS customer_city,
    r.name AS restaurant_name, r.city AS restaurant_city, r.country,
    m.is_vegetarian, m.spice_level
FROM silver_flatten l
LEFT JOIN dim_customers c ON c.customer_id = l.customer_id
LEFT JOIN dim_restaurants r ON r.restaurant_id = l.restaurant_id
LEFT JOIN dim_menu_items m ON m.restaurant_id = l.restaurant_id AND m.item_id = l.item_id
