-- uses: reviews_with_sentiment
SELECT *
FROM reviews_with_sentiment
WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY
        review_timestamp DESC NULLS LAST, review_text DESC NULLS LAST, rating DESC NULLS LAST,
        order_id DESC NULLS LAST, customer_id DESC NULLS LAST, restaurant_id DESC NULLS LAST
) = 1
