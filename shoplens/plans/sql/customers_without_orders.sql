-- Registered customers that no order names.
SELECT DISTINCT customer_id, first_name || ' ' || last_name AS customer_name, email, registration_date
FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
