-- uses: customer_order_patterns
SELECT
    row_number() OVER (
        ORDER BY total_orders DESC, customer_id NULLS LAST, customer_name NULLS LAST, customer_city NULLS LAST
    )::INTEGER AS position,
    *
FROM customer_order_patterns
QUALIFY position <= 10
