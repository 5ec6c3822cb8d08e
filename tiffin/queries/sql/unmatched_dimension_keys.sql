-- uses: silver_flatten
WITH unmatched AS (
    SELECT 'dim_customers' AS dimension, customer_id AS key_id, NULL::VARCHAR AS item_id, order_id, subtotal
    FROM silver_flatten ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'dim_restaurants', restaurant_id, NULL, order_id, subtotal
    FROM silver_flatten ANTI JOIN dim_restaurants USING (restaurant_id)
    UNION ALL
    SELECT 'dim_menu_items', restaurant_id, item_id, order_id, subtotal
    FROM silver_flatten ANTI JOIN dim_menu_items USING (restaurant_id, item_id)
)
SELECT
    dimension, key_id, item_id,
    count(*) AS line_count, count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_subtotal
FROM unmatched
GROUP BY ALL
