-- uses: current_orders
WITH customers AS (
    SELECT
        customer_id, (DATE '2024-04-08' - (max(order_timestamp) AT TIME ZONE 'UTC')::DATE)::INTEGER AS recency_days,
        count(*) AS total_orders, sum(amount) AS spend
    FROM current_orders
    WHERE customer_id IS NOT NULL AND order_timestamp < '2024-04-08 00:00:00+00'
    GROUP BY customer_id
)
SELECT
    customer_id, recency_days, total_orders, spend::DOUBLE AS total_spend,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM customers
