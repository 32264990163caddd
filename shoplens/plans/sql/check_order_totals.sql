-- Current orders whose total differs from the sum of their line subtotals.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
li AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT order_id, CAST(sum(CAST(CAST(subtotal AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS lines_total, count(*) AS n_lines FROM li GROUP BY 1),
o AS (SELECT order_id, CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS total_amount FROM cur)
SELECT o.order_id, o.total_amount, t.lines_total, coalesce(t.n_lines, 0) AS n_lines,
       CAST(o.total_amount - t.lines_total AS DECIMAL(28,2)) AS difference
FROM o LEFT JOIN t USING (order_id)
WHERE o.total_amount IS NULL OR t.lines_total IS NULL OR o.total_amount <> t.lines_total
