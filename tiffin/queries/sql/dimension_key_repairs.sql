-- uses: unmatched_dimension_keys
WITH known AS (
    SELECT 'dim_customers' AS dimension, customer_id AS key_id, NULL::VARCHAR AS item_id FROM dim_customers
    UNION SELECT 'dim_restaurants', restaurant_id, NULL FROM dim_restaurants
    UNION SELECT 'dim_menu_items', restaurant_id, item_id FROM dim_menu_items WHERE item_id IS NOT NULL
)
SELECT u.*, k.key_id AS meant_key_id, k.item_id AS meant_item_id
FROM unmatched_dimension_keys u
JOIN known k
    ON k.dimension = u.dimension AND lower(trim(k.key_id, ' ')) = lower(trim(u.key_id, ' '))
    AND lower(trim(k.item_id, ' ')) IS NOT DISTINCT FROM lower(trim(u.item_id, ' '))
QUALIFY count(*) OVER (PARTITION BY u.dimension, u.key_id, u.item_id) = 1
