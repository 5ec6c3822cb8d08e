WITH words AS (
    SELECT review_text, unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS term
    FROM (SELECT DISTINCT review_text FROM reviews)
),
scores AS (
    SELECT review_text, sum(weight) AS score FROM words JOIN lexicon USING (term) GROUP BY review_text
)
SELECT
    reviews.*,
    CASE
        WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' WHEN review_text IS NOT NULL THEN 'neutral'
    END AS sentiment
FROM reviews LEFT JOIN scores USING (review_text)
