-- uses: current_orders
WITH listed AS (
    SELECT
        restaurant_id, item_id,
        round(min(price)::VARCHAR::DECIMAL(38, 18), 2) AS lowest,
        round(max(price)::VARCHAR::DECIMAL(38, 18), 2) AS highest
    FROM dim_menu_items
    WHERE price IS NOT NULL
    GROUP BY restaurant_id, item_id
),
items AS (
    SELECT restaurant_id, item.item_id, item.quantity, round(item.unit_price::VARCHAR::DECIMAL(38, 18), 2) AS charged
    FROM (SELECT restaurant_id, unnest(items) AS item FROM current_orders)
    WHERE item.unit_price IS NOT NULL AND item.quantity > 0
)
SELECT
    restaurant_id, item_id, lowest::DOUBLE AS lowest_price, highest::DOUBLE AS highest_price, count(*) AS line_count,
    count(*) FILTER (charged > highest) AS overcharged_lines,
    coalesce(sum((charged - highest) * quantity) FILTER (charged > highest), 0)::DOUBLE AS overcharged_amount,
    count(*) FILTER (charged < lowest) AS undercharged_lines,
    coalesce(sum((lowest - charged) * quantity) FILTER (charged < lowest), 0)::DOUBLE AS undercharged_amount
FROM items JOIN listed USING (restaurant_id, item_id)
GROUP BY restaurant_id, item_id, lowest, highest
