-- uses: basket_items
WITH RECURSIVE common AS (
    SELECT * FROM basket_items QUALIFY count(*) OVER (PARTITION BY restaurant_id, item_id) >= 5
),
subsets AS (
    SELECT restaurant_id, baskets, order_id, [item_id] AS ids FROM common
    UNION ALL
    SELECT s.restaurant_id, s.baskets, s.order_id, list_append(s.ids, c.item_id)
    FROM subsets s
    JOIN common c ON c.order_id = s.order_id AND c.item_id > s.ids[-1]
    WHERE len(s.ids) < 4
)
SELECT
    restaurant_id, array_to_string(ids, ',') AS item_ids, len(ids)::INTEGER AS set_size,
    count(*) AS set_orders, count(*) / baskets AS support
FROM subsets
WHERE len(ids) > 1
GROUP BY restaurant_id, baskets, ids
HAVING count(*) >= 5 AND count(*) * 50 >= baskets
