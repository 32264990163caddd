-- Report header: trailing-year revenue and orders, their ratio, customers and leaders.
WITH m AS (
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day
  FROM cur
)
SELECT strftime(day, '%Y-%m') AS month, CAST(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue,
       count(*) AS orders_count
FROM d WHERE day >= DATE '2024-11-13'
GROUP BY 1 ORDER BY 1
), t AS (
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), cust AS (SELECT DISTINCT * FROM customers),
per AS (
  SELECT customer_id, count(*) AS orders_count,
         sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2))) AS total_spent
  FROM cur GROUP BY customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
       p.orders_count, CAST(p.total_spent AS DECIMAL(28,2)) AS total_spent
FROM per p JOIN cust c USING (customer_id)
ORDER BY total_spent DESC NULLS LAST, customer_id
LIMIT 10
), p AS (
WITH li AS (SELECT DISTINCT * FROM order_items),
rv AS (SELECT DISTINCT * FROM reviews),
s AS (SELECT product_id, sum(CAST(CAST(subtotal AS VARCHAR) AS DECIMAL(18,2))) AS revenue, sum(quantity) AS units
      FROM li WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT product_id, count(*) AS n, sum(rating) AS rs, count(rating) AS rc FROM rv GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category,
       CAST(coalesce(s.revenue, 0) * greatest(coalesce(r.n, 0), 1) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(s.units, 0) * greatest(coalesce(r.n, 0), 1) AS BIGINT) AS units_sold,
       CASE WHEN r.rc > 0 THEN CAST(sign(r.rs) * ((200 * abs(r.rs) + r.rc) // (2 * r.rc)) / 100.0 AS DECIMAL(4,2)) END AS average_rating
FROM products p LEFT JOIN s USING (product_id) LEFT JOIN r USING (product_id)
ORDER BY total_revenue DESC, product_id
),
s AS (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(28,2)) AS total_revenue, CAST(coalesce(sum(orders_count), 0) AS BIGINT) AS total_orders FROM m)
SELECT s.total_revenue, s.total_orders,
       CASE WHEN s.total_orders = 0 THEN CAST(0 AS DECIMAL(28,2))
            ELSE CAST(sign(s.total_revenue) * ((2 * abs(CAST(s.total_revenue * 100 AS HUGEINT)) + s.total_orders) // (2 * s.total_orders)) / 100.0 AS DECIMAL(28,2)) END AS average_order_value,
       (SELECT count(*) FROM customers) AS total_customers,
       CASE WHEN (SELECT count(*) FROM t) = 0 THEN 'N/A' ELSE (SELECT customer_name FROM t ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 1) END AS top_customer_name,
       CASE WHEN (SELECT count(*) FROM p) = 0 THEN 'N/A' ELSE (SELECT product_name FROM p ORDER BY total_revenue DESC, product_id LIMIT 1) END AS best_product_name
FROM s
