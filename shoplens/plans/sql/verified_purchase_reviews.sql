-- Reviews marked by whether the author ever ordered the product.
WITH rv AS (SELECT DISTINCT review_id, customer_id, product_id FROM reviews),
b AS (SELECT DISTINCT o.customer_id, li.product_id FROM order_items li JOIN shop_orders o USING (order_id))
SELECT rv.review_id, rv.customer_id, rv.product_id,
       EXISTS (SELECT 1 FROM b WHERE b.customer_id = rv.customer_id AND b.product_id = rv.product_id) AS verified
FROM rv
