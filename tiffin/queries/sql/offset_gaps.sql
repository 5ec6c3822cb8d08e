SELECT
    "partition",
    lag("offset") OVER received + 1 AS first_missing,
    "offset" - 1 AS last_missing,
    "offset" - lag("offset") OVER received - 1 AS missing_count,
    lag("timestamp") OVER received AS time_before,
    "timestamp" AS time_after
FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM order_messages)
WINDOW received AS (PARTITION BY "partition" ORDER BY "offset")
QUALIFY missing_count > 0
