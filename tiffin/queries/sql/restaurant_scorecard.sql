-- uses: current_orders, sentiment_incremental
WITH ids AS (
    SELECT restaurant_id AS id FROM current_orders
    UNION SELECT restaurant_id FROM sentiment_incremental
    UNION SELECT restaurant_id FROM dim_restaurants
),
regulars AS (
    SELECT restaurant_id, customer_id FROM current_orders GROUP BY restaurant_id, customer_id HAVING count(*) >= 2
)
SELECT
    id AS restaurant_id,
    (SELECT min(name) FROM dim_restaurants d WHERE d.restaurant_id = id) AS restaurant_name,
    (SELECT count(*) FROM current_orders o WHERE o.restaurant_id = id) AS total_orders,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM current_orders o WHERE o.restaurant_id = id) AS revenue,
    (SELECT count(customer_id) FROM regulars g WHERE g.restaurant_id = id) AS repeat_customers,
    (SELECT count(*) FROM sentiment_incremental r WHERE r.restaurant_id = id) AS review_count,
    (
        SELECT avg(rating) FROM sentiment_incremental r WHERE r.restaurant_id = id AND rating BETWEEN 1 AND 5
    ) AS avg_rating,
    (
        SELECT avg(CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END)
        FROM sentiment_incremental r WHERE r.restaurant_id = id
    ) AS net_sentiment
FROM ids
WHERE id IS NOT NULL
