-- uses: current_orders
WITH members AS (
    SELECT customer_id, min(join_date) AS joined FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
),
waits AS (
    SELECT joined, min((order_timestamp AT TIME ZONE 'UTC')::DATE) - joined AS wait
    FROM members LEFT JOIN current_orders USING (customer_id)
    WHERE joined IS NOT NULL
    GROUP BY customer_id, joined
)
SELECT
    date_trunc('week', joined)::DATE AS join_week, count(*) AS customers,
    count(*) FILTER (wait < 0) AS ordered_before_joining, count(*) FILTER (wait >= 0) AS activated,
    count(*) FILTER (wait BETWEEN 0 AND 6) AS activated_in_first_week,
    avg(wait) FILTER (wait >= 0) AS avg_days_to_first_order, join_week < '2024-01-15' AS before_order_history
FROM waits
GROUP BY join_week
