-- uses: silver_flatten
WITH checked AS (
    SELECT
        restaurant_id,
        order_timestamp IS NULL AS untimed,
        item_id IS NULL AS unnamed,
        coalesce(quantity < 1, true) AS uncounted,
        coalesce(unit_price < 0 OR subtotal < 0, true) AS unpriced,
        coalesce(abs(subtotal - quantity * unit_price) > 0.005, false) AS mismatched
    FROM silver_flatten
)
SELECT
    restaurant_id,
    count(*) AS line_count,
    count(*) FILTER (untimed) AS no_timestamp,
    count(*) FILTER (unnamed) AS no_item_id,
    count(*) FILTER (uncounted) AS bad_quantity,
    count(*) FILTER (unpriced) AS bad_amount,
    count(*) FILTER (mismatched) AS subtotal_mismatch,
    count(*) FILTER (untimed OR unnamed OR uncounted OR unpriced OR mismatched) AS invalid_lines
FROM checked
GROUP BY restaurant_id
