-- uses: sentiment_incremental
WITH dated AS (
    SELECT *, date_trunc('week', review_timestamp AT TIME ZONE 'UTC')::DATE AS week_start
    FROM sentiment_incremental
    WHERE restaurant_id IS NOT NULL AND review_timestamp IS NOT NULL AND sentiment IS NOT NULL
),
weeks AS (
    SELECT
        restaurant_id, week_start, count(*) AS review_count, avg((sentiment = 'negative')::INTEGER) AS negative_share,
        avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM dated
    GROUP BY ALL
)
SELECT w.*, count(p.review_id) AS prior_reviews, avg((p.sentiment = 'negative')::INTEGER) AS prior_negative_share
FROM weeks w
LEFT JOIN dated p ON p.restaurant_id = w.restaurant_id AND p.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
GROUP BY ALL
