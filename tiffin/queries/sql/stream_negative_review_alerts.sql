-- uses: timed_messages, reviews_with_sentiment
SELECT DISTINCT r.review_id, r.review_timestamp, o.order_id, o.order_timestamp, o.restaurant_id, o.customer_id
FROM reviews_with_sentiment r
JOIN timed_messages o ON o.order_id = r.order_id
WHERE r.review_id IS NOT NULL AND r.sentiment = 'negative'
    AND r.review_timestamp BETWEEN o.order_timestamp AND o.order_timestamp + INTERVAL 72 HOURS
