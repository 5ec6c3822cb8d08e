WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '(?:[a-z0-9]|[^[:ascii:]])+'
    ) AS words, row_number() OVER () AS text_number
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT *, list(word) OVER ten AS ahead
    FROM (
        SELECT
            * EXCLUDE (words), least(len(words), 10) AS size,
            unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
    WINDOW ten AS (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
sought AS (SELECT item_id, size, ahead AS phrase FROM windows WHERE doc_id IS NULL AND len(ahead) = size),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM (
        SELECT doc_id, place, ahead[:sizes.size] AS phrase
        FROM windows, (SELECT DISTINCT size FROM sought) sizes
    ) JOIN sought USING (phrase)
)
SELECT
    doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
