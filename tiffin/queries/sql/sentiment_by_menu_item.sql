-- uses: sentiment_incremental, current_orders
SELECT
    dishes.restaurant_id, item_id, count(*) AS review_count,
    count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM (SELECT DISTINCT order_id, restaurant_id, unnest(items).item_id AS item_id FROM current_orders) dishes
JOIN sentiment_incremental USING (order_id)
WHERE item_id IS NOT NULL
GROUP BY ALL
