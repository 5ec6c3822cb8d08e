-- uses: rejected_messages, revenue_by_restaurant, orders_by_hour, customer_order_patterns
SELECT *, enriched_lines = silver_lines AS lines_agree, hourly_orders = silver_orders AS orders_agree
FROM (
    SELECT
        (SELECT count(*) FROM order_messages) AS messages,
        (SELECT count(*) FROM rejected_messages) AS dropped_messages,
        (SELECT count(*) FROM silver_flatten) AS silver_lines,
        (SELECT count(DISTINCT order_id) FROM silver_flatten) AS silver_orders,
        (SELECT coalesce(sum(subtotal), 0) FROM silver_flatten) AS silver_revenue,
        (SELECT count(*) FROM orders_enriched) AS enriched_lines,
        (SELECT coalesce(sum(total_revenue), 0) FROM revenue_by_restaurant) AS restaurant_revenue,
        (SELECT coalesce(sum(total_spend), 0) FROM customer_order_patterns) AS customer_spend,
        (SELECT coalesce(sum(total_orders), 0)::BIGINT FROM orders_by_hour) AS hourly_orders
)
