-- uses: current_orders
WITH weeks AS (
    SELECT DISTINCT customer_id, date_trunc('week', order_timestamp AT TIME ZONE 'UTC')::DATE AS week
    FROM current_orders
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
),
members AS (
    SELECT customer_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY customer_id
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(*) AS active_customers, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (customer_id)
GROUP BY cohort_week, weeks_since, cohort_size
