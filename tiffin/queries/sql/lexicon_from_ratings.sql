-- uses: sentiment_incremental
WITH rated AS (
    SELECT review_id, review_text, rating > 3 AS is_high
    FROM sentiment_incremental
    WHERE review_text IS NOT NULL AND rating IN (1, 2, 4, 5)
),
terms AS (
    SELECT term, count(*) FILTER (is_high) AS high_reviews, count(*) FILTER (NOT is_high) AS low_reviews
    FROM (
        SELECT DISTINCT review_id, is_high, unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS term FROM rated
    )
    GROUP BY term
    HAVING count(*) >= 5
)
SELECT
    terms.*,
    ln(
        (high_reviews + 1) * (SELECT count(*) + 2 FROM rated WHERE NOT is_high)
        / ((low_reviews + 1) * (SELECT count(*) + 2 FROM rated WHERE is_high))
    ) AS learned_weight,
    weight AS lexicon_weight
FROM terms LEFT JOIN lexicon USING (term)
