-- uses: silver_flatten
SELECT m.restaurant_id, m.item_id, min(m.name) AS item_name, max(l.order_timestamp) AS last_ordered
FROM dim_menu_items m
LEFT JOIN silver_flatten l
    ON l.restaurant_id = m.restaurant_id AND l.item_id = m.item_id AND l.order_timestamp < '2024-04-08 00:00:00+00'
WHERE m.restaurant_id IS NOT NULL AND m.item_id IS NOT NULL
GROUP BY m.restaurant_id, m.item_id
HAVING last_ordered IS NULL OR last_ordered < '2024-03-11 00:00:00+00'
