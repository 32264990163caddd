-- Catalogue products on no order line.
SELECT product_id, product_name, category, stock_quantity FROM products
WHERE product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
