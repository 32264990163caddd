-- Revenue, units, orders and buyers for every combination of month, category and customer state.
WITH facts AS (
  WITH cur AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
  )
  SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id,
         CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(o.order_date, '%Y-%m-%d') AS DATE) END AS order_date,
         s.status, lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) AS category, p.supplier, c.state AS customer_state,
         CAST(i.quantity AS INTEGER) AS quantity, CAST(CAST(i.unit_price AS VARCHAR) AS DECIMAL(18,2)) AS unit_price,
         CAST(CAST(i.subtotal AS VARCHAR) AS DECIMAL(18,2)) AS revenue
  FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN cur o USING (order_id) LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN (SELECT DISTINCT customer_id, state FROM customers) c ON c.customer_id = o.customer_id
  LEFT JOIN (VALUES ('Pending'), ('Processing'), ('Shipped'), ('Delivered'), ('Cancelled')) s(status)
    ON lower(s.status) = lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g'))
), f AS (SELECT *, strftime(order_date, '%Y-%m') AS month FROM facts)
SELECT CASE WHEN GROUPING(month, category, customer_state) = 7 THEN 'all' ELSE concat_ws(',',
         CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(category) = 0 THEN 'category' END,
         CASE WHEN GROUPING(customer_state) = 0 THEN 'customer_state' END) END AS grouped_by,
       month, category, customer_state, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS buyers
FROM f GROUP BY CUBE (month, category, customer_state)
