-- uses: decoded_messages, silver_flatten, orders_enriched, reviews_with_sentiment
-- Each table by the rows that it is made from. Those with one group_key make one row of an aggregated table.
WITH parts (table_name, group_key, customer_id, subtotal) AS (
    SELECT 'orders_raw', NULL::VARCHAR, customer_id, NULL::DOUBLE FROM decoded_messages
    UNION ALL SELECT 'orders_silver', NULL, customer_id, subtotal FROM silver_flatten
    UNION ALL SELECT 'orders_enriched', NULL, customer_id, subtotal FROM orders_enriched
    UNION ALL SELECT 'reviews', NULL, customer_id, NULL FROM reviews
    UNION ALL SELECT 'reviews_with_sentiment', NULL, customer_id, NULL FROM reviews_with_sentiment
    UNION ALL SELECT 'dim_customers', NULL, customer_id, NULL FROM dim_customers
    UNION ALL SELECT 'dim_customers_history', NULL, customer_id, NULL FROM dim_customers_history
    UNION ALL
    SELECT
        'revenue_by_restaurant', to_json([restaurant_id, restaurant_name, restaurant_city, country]),
        customer_id, subtotal
    FROM orders_enriched
    UNION ALL
    SELECT 'orders_by_hour', to_json([hour(order_timestamp AT TIME ZONE 'UTC')]), customer_id, NULL
    FROM orders_enriched
    UNION ALL
    SELECT 'customer_order_patterns', to_json([customer_id, customer_name, customer_city]), customer_id, subtotal
    FROM orders_enriched
    UNION ALL
    SELECT 'sentiment_by_restaurant', to_json([restaurant_id, sentiment]), customer_id, NULL
    FROM reviews_with_sentiment
),
judged AS (
    SELECT *, customer_id IS NULL OR customer_id IN (
        SELECT customer_id FROM decoded_messages
        WHERE customer_id IS NOT NULL AND broker_timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
    ) AS stays
    FROM parts
),
names AS (
    SELECT unnest([
        'orders_raw', 'orders_silver', 'orders_enriched', 'reviews', 'reviews_with_sentiment', 'dim_customers',
        'dim_customers_history', 'revenue_by_restaurant', 'orders_by_hour', 'customer_order_patterns',
        'sentiment_by_restaurant'
    ]) AS table_name
)
SELECT
    table_name,
    count(stays) FILTER (group_key IS NULL) + count(DISTINCT group_key) AS rows_before,
    count(*) FILTER (stays AND group_key IS NULL) + count(DISTINCT group_key) FILTER (stays) AS rows_after,
    sum(subtotal) FILTER (stays) AS value_after
FROM names LEFT JOIN judged USING (table_name)
GROUP BY table_name
