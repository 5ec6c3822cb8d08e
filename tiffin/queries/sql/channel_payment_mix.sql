-- uses: current_orders
SELECT
    restaurant_id,
    coalesce(nullif(lower(trim(order_type, ' ')), ''), 'unknown') AS order_type,
    coalesce(nullif(lower(trim(payment_method, ' ')), ''), 'unknown') AS payment_method,
    count(*) AS total_orders,
    sum(total_amount) AS billed_total,
    count(*) / sum(count(*)) OVER (PARTITION BY restaurant_id) AS order_share
FROM current_orders
GROUP BY 1, 2, 3
