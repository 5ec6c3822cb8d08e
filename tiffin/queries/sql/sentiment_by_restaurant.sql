-- uses: reviews_with_sentiment
SELECT restaurant_id, sentiment, count(review_id) AS review_count, avg(rating) AS avg_rating
FROM reviews_with_sentiment
GROUP BY ALL
