-- uses: current_orders, sentiment_incremental
WITH waits AS (
    SELECT
        r.review_id, r.restaurant_id, r.sentiment,
        min(epoch_us(o.order_timestamp) - epoch_us(r.review_timestamp)) / 86400e6 AS wait_days
    FROM sentiment_incremental r
    LEFT JOIN current_orders o
        ON o.customer_id = r.customer_id AND o.restaurant_id = r.restaurant_id
        AND o.order_id IS DISTINCT FROM r.order_id
        AND o.order_timestamp > r.review_timestamp AND o.order_timestamp <= r.review_timestamp + INTERVAL 672 HOURS
    WHERE r.customer_id IS NOT NULL AND r.restaurant_id IS NOT NULL AND r.review_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    restaurant_id, sentiment, count(*) AS review_count, count(wait_days) AS returned_count,
    count(wait_days) / count(*) AS return_rate, avg(wait_days) AS avg_days_to_return
FROM waits
GROUP BY ALL
