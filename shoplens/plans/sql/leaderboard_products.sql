-- The five best products by reported revenue, revenue as currency text.
WITH p AS (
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
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS position, product_id,
       product_name AS product, category, '$' || format('{:,.2f}', total_revenue) AS total_revenue, units_sold, average_rating
FROM p ORDER BY position LIMIT 5
