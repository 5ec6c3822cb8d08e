-- uses: timed_messages
WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(order_timestamp) / 600) - unnest([0, 1, 2])) * 600) AS window_start
    FROM timed_messages
    WHERE restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL
)
SELECT
    restaurant_id, window_start, window_start + INTERVAL 30 MINUTES AS window_end,
    count(DISTINCT order_id) AS total_orders
FROM windowed
GROUP BY restaurant_id, window_start
HAVING total_orders >= 10
