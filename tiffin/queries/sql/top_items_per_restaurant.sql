-- uses: current_orders
WITH sales AS (
    SELECT
        restaurant_id, item.item_id, min(item.name) AS item_name, count(DISTINCT order_id) AS total_orders,
        coalesce(sum(item.quantity), 0)::BIGINT AS units,
        coalesce(sum(round(item.subtotal::VARCHAR::DECIMAL(38, 18), 2)), 0) AS sold
    FROM (SELECT restaurant_id, order_id, unnest(items) AS item FROM current_orders)
    WHERE restaurant_id IS NOT NULL AND item.item_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    restaurant_id, row_number() OVER (PARTITION BY restaurant_id ORDER BY sold DESC, item_id)::INTEGER AS position,
    item_id, item_name, total_orders, units, sold::DOUBLE AS revenue
FROM sales
QUALIFY position <= 3
