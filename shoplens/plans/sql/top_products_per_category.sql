-- Three best products by true revenue in each stored category.
WITH li AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT product_id, sum(CAST(CAST(subtotal AS VARCHAR) AS DECIMAL(18,2))) AS revenue, sum(quantity) AS units
      FROM li WHERE product_id IS NOT NULL GROUP BY 1),
p AS (SELECT p.category, p.product_id, p.product_name, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
             CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold FROM products p LEFT JOIN s USING (product_id)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank FROM p)
SELECT category, rank, product_id, product_name, total_revenue, units_sold FROM r WHERE rank <= 3
