-- uses: silver_flatten
WITH keys AS (
    SELECT
        'dim_customers' AS dimension, customer_id AS key_id, NULL::VARCHAR AS item_id, customer_id IS NULL AS has_null,
        count(*) AS row_count, count(DISTINCT d) AS variants,
        (SELECT count(*) FROM silver_flatten l WHERE l.customer_id = d.customer_id) AS affected_lines
    FROM dim_customers d GROUP BY customer_id
    UNION ALL
    SELECT
        'dim_restaurants', restaurant_id, NULL, restaurant_id IS NULL, count(*), count(DISTINCT d),
        (SELECT count(*) FROM silver_flatten l WHERE l.restaurant_id = d.restaurant_id)
    FROM dim_restaurants d GROUP BY restaurant_id
    UNION ALL
    SELECT
        'dim_menu_items', restaurant_id, item_id, restaurant_id IS NULL OR item_id IS NULL, count(*), count(DISTINCT d),
        (SELECT count(*) FROM silver_flatten l WHERE l.restaurant_id = d.restaurant_id AND l.item_id = d.item_id)
    FROM dim_menu_items d GROUP BY restaurant_id, item_id
)
SELECT
    dimension, key_id, item_id,
    CASE WHEN has_null THEN 'null_key' WHEN variants = 1 THEN 'copies' ELSE 'conflict' END AS problem,
    row_count, affected_lines
FROM keys
WHERE has_null OR row_count > 1
