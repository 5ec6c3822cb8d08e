-- uses: decoded_messages
-- Decoded messages with their two time texts read as instants.
WITH texts AS (
    SELECT ordered AS text FROM decoded_messages UNION SELECT created FROM decoded_messages
),
instants AS (
    SELECT text, TRY_CAST(
        text[1:10] || ' '
        || coalesce(nullif(regexp_extract(text, '[T ]([\d:.]+)', 1), ''), '00:00:00')
        || coalesce(nullif(regexp_extract(text, '[+-]\d\d:\d\d$'), ''), '+00:00') AS TIMESTAMPTZ) AS instant
    FROM texts
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?')
)
SELECT m.*, o.instant AS order_timestamp, c.instant AS created_at
FROM decoded_messages m
LEFT JOIN instants o ON o.text = m.ordered
LEFT JOIN instants c ON c.text = m.created
