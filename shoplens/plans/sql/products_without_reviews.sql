-- Catalogue products without any review, with true sales.
WITH li AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT product_id, sum(CAST(CAST(subtotal AS VARCHAR) AS DECIMAL(18,2))) AS revenue, sum(quantity) AS units
      FROM li WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.product_name, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold
FROM products p LEFT JOIN s USING (product_id)
WHERE p.product_id NOT IN (SELECT product_id FROM reviews WHERE product_id IS NOT NULL)
ORDER BY total_revenue DESC, product_id
