-- uses: timed_messages
-- The newest message of every order.
SELECT
    *,
    coalesce(len(items), 0)::INTEGER AS line_count,
    coalesce(list_sum([round(item.subtotal::VARCHAR::DECIMAL(38, 18), 2) FOR item IN items]), 0) AS amount
FROM timed_messages
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY created_at DESC NULLS LAST, broker_timestamp DESC, "partition" DESC, "offset" DESC
) = 1
