-- uses: current_orders
WITH totals AS (
    SELECT customer_id, count(*) AS total_orders, count(DISTINCT restaurant_id) AS restaurant_count
    FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1
),
restaurants AS (
    SELECT DISTINCT ON (customer_id) customer_id, restaurant_id AS favourite_restaurant, count(*) AS orders
    FROM current_orders WHERE restaurant_id IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, 2
),
hours AS (
    SELECT DISTINCT ON (customer_id) customer_id, hour(order_timestamp AT TIME ZONE 'UTC')::INTEGER AS favourite_hour
    FROM current_orders WHERE order_timestamp IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, 2
),
categories AS (
    SELECT DISTINCT ON (customer_id) customer_id, item.category AS favourite_category
    FROM (SELECT customer_id, unnest(items) AS item FROM current_orders)
    WHERE item.category IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, 2
)
SELECT totals.*, favourite_restaurant, coalesce(orders, 0) AS favourite_orders, favourite_hour, favourite_category
FROM totals
LEFT JOIN restaurants USING (customer_id)
LEFT JOIN hours USING (customer_id)
LEFT JOIN categories USING (customer_id)
