-- uses: timed_messages
WITH statuses AS (
    SELECT
        order_id, restaurant_id, created_at, lower(trim(order_status, ' ')) AS status,
        row_number() OVER (ORDER BY created_at, broker_timestamp, "partition", "offset") AS step
    FROM timed_messages
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND created_at IS NOT NULL
),
stays AS (
    SELECT * FROM statuses QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY step)
),
moves AS (
    SELECT
        restaurant_id, lag(status) OVER history AS from_status, status AS to_status,
        (epoch_us(created_at) - epoch_us(lag(created_at) OVER history)) / 1e6 AS seconds
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY step)
)
SELECT
    restaurant_id, from_status, to_status,
    count(*) AS transition_count, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
