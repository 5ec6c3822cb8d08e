-- uses: current_orders
WITH days AS (
    SELECT
        restaurant_id, (order_timestamp AT TIME ZONE 'UTC')::DATE AS order_date,
        count(*) AS orders, sum(amount) AS sold
    FROM current_orders
    WHERE order_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.restaurant_id, d.order_date, d.orders AS total_orders, d.sold::DOUBLE AS revenue,
    (sum(earlier.sold) FILTER (earlier.order_date >= d.order_date - 6))::DOUBLE AS revenue_7d,
    sum(earlier.sold)::DOUBLE AS revenue_to_date
FROM days d
JOIN days earlier ON earlier.restaurant_id IS NOT DISTINCT FROM d.restaurant_id AND earlier.order_date <= d.order_date
GROUP BY ALL
