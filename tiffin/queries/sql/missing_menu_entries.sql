-- uses: silver_flatten
WITH menu AS (
    SELECT *, lower(trim(restaurant_id, ' ')) AS kitchen, lower(trim(item_id, ' ')) AS dish
    FROM (SELECT restaurant_id, item_id FROM dim_menu_items UNION ALL SELECT restaurant_id, NULL FROM dim_restaurants)
),
unlisted AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, item_id) AS spelled_so
    FROM (SELECT *, lower(trim(restaurant_id, ' ')) AS kitchen, lower(trim(item_id, ' ')) AS dish FROM silver_flatten)
    ANTI JOIN menu USING (kitchen, dish)
    WHERE restaurant_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT
    coalesce(
        (SELECT min(restaurant_id) FROM menu WHERE menu.kitchen = l.kitchen),
        first(restaurant_id ORDER BY spelled_so DESC, restaurant_id, item_id)
    ) AS restaurant_id,
    coalesce(
        (SELECT min(item_id) FROM menu WHERE menu.dish = l.dish),
        first(item_id ORDER BY spelled_so DESC, restaurant_id, item_id)
    ) AS item_id,
    first(item_name ORDER BY order_timestamp DESC NULLS LAST, item_name DESC) FILTER (item_name IS NOT NULL) AS name,
    first(item_category ORDER BY order_timestamp DESC NULLS LAST, item_category DESC)
        FILTER (item_category IS NOT NULL) AS category,
    first(unit_price ORDER BY order_timestamp DESC NULLS LAST, unit_price DESC)
        FILTER (unit_price IS NOT NULL) AS price,
    count(*) AS line_count, min(order_timestamp) AS first_ordered
FROM unlisted l
GROUP BY kitchen, dish
