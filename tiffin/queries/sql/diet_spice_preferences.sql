-- uses: orders_enriched
SELECT
    customer_city, is_vegetarian, spice_level,
    count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS units, sum(subtotal) AS revenue,
    CASE WHEN round(sum(sum(subtotal)) OVER city, 2) <> 0
        THEN sum(subtotal) / sum(sum(subtotal)) OVER city END AS city_share
FROM orders_enriched
GROUP BY customer_city, is_vegetarian, spice_level
WINDOW city AS (PARTITION BY customer_city)
