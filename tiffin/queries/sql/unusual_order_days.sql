-- uses: current_orders
WITH days AS (
    SELECT restaurant_id, (order_timestamp AT TIME ZONE 'UTC')::DATE AS order_date, count(*) AS orders
    FROM current_orders
    WHERE restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT restaurant_id, unnest(range(min(order_date) + 28, DATE '2024-04-08', INTERVAL 1 DAY))::DATE AS order_date
    FROM days
    GROUP BY restaurant_id
),
usual AS (
    SELECT c.restaurant_id, c.order_date, coalesce(sum(e.orders), 0) / 4 AS usual_orders
    FROM (SELECT *, order_date - unnest([7, 14, 21, 28]) AS earlier FROM calendar) c
    LEFT JOIN days e ON e.restaurant_id = c.restaurant_id AND e.order_date = c.earlier
    GROUP BY ALL
)
SELECT
    restaurant_id, order_date, coalesce(orders, 0) AS total_orders, usual_orders,
    2 * (sqrt(total_orders + 0.375) - sqrt(usual_orders + 0.375)) / sqrt(1.25) AS deviation
FROM usual LEFT JOIN days USING (restaurant_id, order_date)
WHERE abs(deviation) >= 3
