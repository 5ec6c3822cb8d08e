-- uses: current_orders, silver_flatten
WITH entries AS (
    SELECT restaurant_id, amount, coalesce(lower(trim(order_status, ' ')) = 'cancelled', false) AS cancelled
    FROM current_orders
    UNION ALL BY NAME
    SELECT restaurant_id, subtotal FROM silver_flatten
)
SELECT
    restaurant_id,
    coalesce(sum(subtotal), 0) AS gross_revenue,
    count(*) FILTER (cancelled) AS cancelled_orders,
    coalesce(sum(amount) FILTER (cancelled), 0)::DOUBLE AS cancelled_amount,
    count(*) FILTER (NOT cancelled) AS net_orders,
    coalesce(sum(amount) FILTER (NOT cancelled), 0)::DOUBLE AS net_revenue,
    avg(amount) FILTER (NOT cancelled) AS avg_order_value
FROM entries
GROUP BY restaurant_id
