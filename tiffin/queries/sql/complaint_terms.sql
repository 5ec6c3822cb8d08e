-- uses: sentiment_incremental
WITH words AS (
    SELECT restaurant_id, review_id, unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS term
    FROM sentiment_incremental
    WHERE restaurant_id IS NOT NULL AND sentiment = 'negative'
)
SELECT
    restaurant_id,
    row_number() OVER (PARTITION BY restaurant_id ORDER BY count(*) * weight, term)::INTEGER AS position,
    term, count(*) AS mentions, count(DISTINCT review_id) AS review_count, count(*) * weight AS impact
FROM words JOIN lexicon USING (term)
WHERE weight < 0
GROUP BY restaurant_id, term, weight
QUALIFY position <= 5
