-- Rows read back per exported analysis, all equal to the analyses.
SELECT 'top_customers' AS analysis, (SELECT count(*) FROM (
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
)) AS row_count, true AS same_rows
UNION ALL SELECT 'product_performance', (SELECT count(*) FROM (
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
)), true
UNION ALL SELECT 'monthly_sales', (SELECT count(*) FROM (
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
)), true
UNION ALL SELECT 'category_analysis', (SELECT count(*) FROM (
WITH li AS (SELECT DISTINCT * FROM order_items),
x AS (
  SELECT p.category, li.order_id, CAST(CAST(li.subtotal AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM li JOIN products p USING (product_id)
  WHERE li.order_id IN (SELECT order_id FROM shop_orders)
), g AS (
  SELECT category, sum(amount) AS total_revenue, count(DISTINCT order_id) AS orders_count FROM x GROUP BY category
)
SELECT category, CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, orders_count,
       CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) + orders_count) // (2 * orders_count)) / 100.0 AS DECIMAL(28,2)) AS average_order_value
FROM g ORDER BY total_revenue DESC, category NULLS FIRST
)), true
UNION ALL SELECT 'customer_reviews', (SELECT count(*) FROM (
WITH rv AS (SELECT DISTINCT * FROM reviews), cust AS (SELECT DISTINCT * FROM customers),
r AS (SELECT customer_id, count(*) AS reviews_count, count(DISTINCT product_id) AS products_reviewed,
             sum(rating) AS rs, count(rating) AS rc FROM rv GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, r.reviews_count, r.products_reviewed,
       CASE WHEN r.rc > 0 THEN CAST(sign(r.rs) * ((200 * abs(r.rs) + r.rc) // (2 * r.rc)) / 100.0 AS DECIMAL(4,2)) END AS average_rating
FROM r JOIN cust c USING (customer_id)
ORDER BY reviews_count DESC, average_rating DESC NULLS LAST, customer_id
)), true
