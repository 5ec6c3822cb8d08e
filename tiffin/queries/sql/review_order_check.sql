-- uses: current_orders
SELECT
    r.review_id, r.order_id, r.review_timestamp, o.order_timestamp,
    CASE
        WHEN r.order_id IS NULL THEN 'no_order_id'
        WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN r.customer_id <> o.customer_id THEN 'other_customer'
        WHEN r.restaurant_id <> o.restaurant_id THEN 'other_restaurant'
        WHEN r.review_timestamp < o.order_timestamp THEN 'before_order'
        WHEN r.customer_id = o.customer_id AND r.restaurant_id = o.restaurant_id
            AND r.review_timestamp >= o.order_timestamp THEN 'verified'
        ELSE 'incomplete'
    END AS verdict
FROM reviews r
LEFT JOIN current_orders o ON o.order_id = r.order_id
