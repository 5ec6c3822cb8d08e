-- uses: current_orders
SELECT order_id, restaurant_id, total_amount, amount::DOUBLE AS amount, (stated - amount)::DOUBLE AS difference
FROM (SELECT *, round(total_amount::VARCHAR::DECIMAL(38, 18), 2) AS stated FROM current_orders)
WHERE stated IS DISTINCT FROM amount
