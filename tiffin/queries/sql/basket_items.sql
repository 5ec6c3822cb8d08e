-- uses: current_orders
-- The distinct items of every current order, with the number of its restaurant's baskets.
SELECT *, count(DISTINCT order_id) OVER (PARTITION BY restaurant_id) AS baskets
FROM (SELECT DISTINCT restaurant_id, order_id, unnest(items).item_id AS item_id FROM current_orders)
WHERE restaurant_id IS NOT NULL AND item_id IS NOT NULL
