-- uses: basket_items
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, item_id) AS item_orders FROM basket_items
)
SELECT
    a.restaurant_id, a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders,
    count(*) / a.item_orders AS confidence_a,
    count(*) / b.item_orders AS confidence_b,
    count(*) * a.baskets / (a.item_orders * b.item_orders) AS lift
FROM counted a
JOIN counted b ON b.order_id = a.order_id AND b.item_id > a.item_id
GROUP BY a.restaurant_id, a.baskets, a.item_id, a.item_orders, b.item_id, b.item_orders
HAVING count(*) >= 5
