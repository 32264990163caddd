-- The most recently loaded row of every order.
SELECT order_id, customer_id, order_date, total_amount, status, shipping_address, loaded_at
FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
