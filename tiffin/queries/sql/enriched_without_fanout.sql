-- uses: silver_flatten
WITH c AS (
    SELECT DISTINCT ON (customer_id) * FROM dim_customers ORDER BY name NULLS LAST, city NULLS LAST
),
r AS (
    SELECT DISTINCT ON (restaurant_id) * FROM dim_restaurants
    ORDER BY name NULLS LAST, city NULLS LAST, country NULLS LAST
),
m AS (
    SELECT DISTINCT ON (restaurant_id, item_id) * FROM dim_menu_items
    ORDER BY is_vegetarian NULLS LAST, spice_level NULLS LAST
)
SELECT
    l.restaurant_id, l.item_id, l.customer_id, l.* EXCLUDE (restaurant_id, item_id, customer_id),
    c.name AS customer_name, c.city AS customer_city,
    r.name AS restaurant_name, r.city AS restaurant_city, r.country,
    m.is_vegetarian, m.spice_level
FROM silver_flatten l
LEFT JOIN c ON c.customer_id = l.customer_id
LEFT JOIN r ON r.restaurant_id = l.restaurant_id
LEFT JOIN m ON m.restaurant_id = l.restaurant_id AND m.item_id = l.item_id
