-- True line revenue, units, products and orders per supplier.
WITH li AS (SELECT DISTINCT * FROM order_items)
SELECT p.supplier, CAST(sum(CAST(CAST(li.subtotal AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(li.quantity) AS BIGINT) AS units, count(DISTINCT li.product_id) AS products_sold,
       count(DISTINCT li.order_id) AS orders_count
FROM li JOIN products p USING (product_id) GROUP BY 1 ORDER BY total_revenue DESC, supplier NULLS FIRST
