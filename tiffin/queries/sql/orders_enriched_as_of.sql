-- uses: silver_flatten
SELECT
    l.restaurant_id, l.item_id, l.customer_id, l.* EXCLUDE (restaurant_id, item_id, customer_id),
    c.name AS customer_name, c.city AS customer_city,
    r.name AS restaurant_name, r.city AS restaurant_city, r.country,
    m.is_vegetarian, m.spice_level,
    c.version_id AS customer_version, r.version_id AS restaurant_version, m.version_id AS menu_version
FROM silver_flatten l
LEFT JOIN LATERAL (
    SELECT * FROM dim_customers_history h
    WHERE h.customer_id = l.customer_id
        AND valid_from <= l.order_timestamp AND (valid_to IS NULL OR l.order_timestamp < valid_to)
    ORDER BY valid_from DESC, version_id DESC LIMIT 1
) c ON true
LEFT JOIN LATERAL (
    SELECT * FROM dim_restaurants_history h
    WHERE h.restaurant_id = l.restaurant_id
        AND valid_from <= l.order_timestamp AND (valid_to IS NULL OR l.order_timestamp < valid_to)
    ORDER BY valid_from DESC, version_id DESC LIMIT 1
) r ON true
LEFT JOIN LATERAL (
    SELECT * FROM dim_menu_items_history h
    WHERE h.restaurant_id = l.restaurant_id AND h.item_id = l.item_id
        AND valid_from <= l.order_timestamp AND (valid_to IS NULL OR l.order_timestamp < valid_to)
    ORDER BY valid_from DESC, version_id DESC LIMIT 1
) m ON true
