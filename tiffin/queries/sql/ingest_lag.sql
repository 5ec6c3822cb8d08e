-- uses: timed_messages
SELECT
    "partition",
    (broker_timestamp AT TIME ZONE 'UTC')::DATE AS broker_date,
    count(*) AS message_count,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    count(seconds) AS timed_count,
    count(*) FILTER (seconds < 0) AS early_count,
    count(*) FILTER (seconds > 600) AS late_count,
    median(seconds) AS median_lag,
    max(seconds) AS max_lag
FROM (SELECT *, (epoch_us(broker_timestamp) - epoch_us(created_at)) / 1e6 AS seconds FROM timed_messages)
GROUP BY ALL
