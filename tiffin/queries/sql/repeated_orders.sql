-- uses: decoded_messages
SELECT
    order_id,
    count(*) AS message_count,
    count(DISTINCT value) AS versions,
    count(DISTINCT ("partition", "offset")) - count(DISTINCT value) AS resends,
    count(*) - count(DISTINCT ("partition", "offset")) AS redeliveries,
    min(broker_timestamp) AS first_seen,
    max(broker_timestamp) AS last_seen
FROM decoded_messages
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
