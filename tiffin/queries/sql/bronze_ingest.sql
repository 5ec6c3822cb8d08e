SELECT * FROM order_messages
