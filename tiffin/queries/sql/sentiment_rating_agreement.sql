-- uses: reviews_with_sentiment
WITH counts AS (
    SELECT
        CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS stars,
        count(*) FILTER (sentiment = 'positive') AS positive_count,
        count(*) FILTER (sentiment = 'neutral') AS neutral_count,
        count(*) FILTER (sentiment = 'negative') AS negative_count,
        count(*) FILTER (sentiment IS NULL) AS unlabelled_count
    FROM reviews_with_sentiment
    GROUP BY stars
)
SELECT
    *,
    CASE WHEN stars < 3 THEN negative_count WHEN stars = 3 THEN neutral_count WHEN stars > 3 THEN positive_count END
        / nullif(positive_count + neutral_count + negative_count, 0) AS agreement
FROM counts
