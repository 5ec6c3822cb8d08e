-- The three histories under common key columns.
SELECT 'dim_customers' AS dimension, * RENAME (customer_id AS key_id) FROM dim_customers_history
UNION ALL BY NAME SELECT 'dim_restaurants' AS dimension, * RENAME (restaurant_id AS key_id) FROM dim_restaurants_history
UNION ALL BY NAME SELECT 'dim_menu_items' AS dimension, * RENAME (restaurant_id AS key_id) FROM dim_menu_items_history
