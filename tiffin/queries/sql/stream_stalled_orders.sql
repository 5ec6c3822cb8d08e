-- uses: decoded_messages
WITH watched AS (
    SELECT
        order_id,
        min(broker_timestamp) AS first_seen,
        min(broker_timestamp) + INTERVAL 2 HOURS AS deadline,
        min(broker_timestamp) FILTER (
            lower(trim(order_status, ' ')) IN ('delivered', 'completed', 'cancelled')
        ) AS closed_at
    FROM decoded_messages
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT *, CASE WHEN closed_at IS NULL THEN 'open' ELSE 'closed_late' END AS outcome
FROM watched
WHERE coalesce(closed_at, (SELECT max("timestamp") FROM order_messages)) > deadline
