-- uses: current_orders
SELECT DISTINCT ON (restaurant_id)
    restaurant_id,
    count(*) OVER (PARTITION BY restaurant_id) AS total_orders,
    count(*) OVER past_hour AS peak_orders,
    order_timestamp AS peak_end,
    (sum(amount) OVER past_hour)::DOUBLE AS peak_amount
FROM current_orders
WHERE restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW past_hour AS (
    PARTITION BY restaurant_id ORDER BY epoch_us(order_timestamp) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
)
ORDER BY peak_orders DESC, peak_end
