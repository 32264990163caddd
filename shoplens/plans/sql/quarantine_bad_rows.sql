-- Quarantined rows with the first rule each breaks, parents judged before children.
WITH c AS (SELECT DISTINCT * FROM customers),
c_low AS (SELECT email, min(customer_id) AS lowest FROM c WHERE email IS NOT NULL GROUP BY email),
c_j AS (
  SELECT c.customer_id, CASE
    WHEN c.customer_id IS NULL OR c.first_name IS NULL OR c.last_name IS NULL OR c.email IS NULL THEN 'not_null'
    WHEN c.registration_date IS NOT NULL AND c.registration_date <> '' AND NOT (regexp_full_match(c.registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(c.registration_date, '%Y-%m-%d') IS NOT NULL) THEN 'cast'
    WHEN l.lowest IS NOT NULL AND c.customer_id <> l.lowest THEN 'unique' END AS rule
  FROM c LEFT JOIN c_low l USING (email)
), c_ok AS (SELECT customer_id FROM c_j WHERE rule IS NULL),
p AS (SELECT DISTINCT * FROM products),
p_j AS (SELECT product_id, CASE WHEN product_id IS NULL OR product_name IS NULL OR price IS NULL THEN 'not_null' END AS rule FROM p),
p_ok AS (SELECT product_id FROM p_j WHERE rule IS NULL),
o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
o_j AS (
  SELECT order_id, CASE
    WHEN order_id IS NULL OR customer_id IS NULL THEN 'not_null'
    WHEN order_date IS NOT NULL AND order_date <> '' AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL) THEN 'cast'
    WHEN customer_id NOT IN (SELECT customer_id FROM c_ok) THEN 'foreign_key' END AS rule
  FROM o
), o_ok AS (SELECT order_id FROM o_j WHERE rule IS NULL),
li AS (SELECT DISTINCT * FROM order_items),
li_j AS (
  SELECT order_item_id, CASE
    WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR subtotal IS NULL THEN 'not_null'
    WHEN order_id NOT IN (SELECT order_id FROM o_ok) OR product_id NOT IN (SELECT product_id FROM p_ok) THEN 'foreign_key' END AS rule
  FROM li
), r AS (SELECT DISTINCT * FROM reviews),
r_j AS (
  SELECT review_id, CASE
    WHEN review_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR rating IS NULL THEN 'not_null'
    WHEN review_date IS NOT NULL AND review_date <> '' AND NOT (regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL) THEN 'cast'
    WHEN rating NOT BETWEEN 1 AND 5 THEN 'range'
    WHEN product_id NOT IN (SELECT product_id FROM p_ok) OR customer_id NOT IN (SELECT customer_id FROM c_ok) THEN 'foreign_key' END AS rule
  FROM r
)
SELECT 'customers' AS table_name, customer_id AS row_key, rule FROM c_j WHERE rule IS NOT NULL
UNION ALL SELECT 'products', product_id, rule FROM p_j WHERE rule IS NOT NULL
UNION ALL SELECT 'shop_orders', order_id, rule FROM o_j WHERE rule IS NOT NULL
UNION ALL SELECT 'order_items', order_item_id, rule FROM li_j WHERE rule IS NOT NULL
UNION ALL SELECT 'reviews', review_id, rule FROM r_j WHERE rule IS NOT NULL
