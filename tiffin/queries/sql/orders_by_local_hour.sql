-- uses: current_orders
WITH zones AS (
    SELECT restaurant_id, min(time_zone) AS zone FROM dim_restaurants GROUP BY restaurant_id
    HAVING zone IN (SELECT name FROM pg_timezone_names())
),
local_times AS (
    SELECT coalesce(zone, 'UTC') AS time_zone, timezone(coalesce(zone, 'UTC'), order_timestamp) AS local_time
    FROM current_orders LEFT JOIN zones USING (restaurant_id)
    WHERE order_timestamp IS NOT NULL
)
SELECT
    time_zone, isodow(local_time)::INTEGER AS local_weekday, hour(local_time)::INTEGER AS local_hour,
    count(*) AS total_orders, count(*) / sum(count(*)) OVER (PARTITION BY time_zone) AS zone_share
FROM local_times
GROUP BY time_zone, local_weekday, local_hour
