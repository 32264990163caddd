-- Orders per number of unique lines.
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
n AS (SELECT order_id, count(*) AS k FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
s AS (SELECT CAST(coalesce(n.k, 0) AS BIGINT) AS n_lines FROM ids LEFT JOIN n USING (order_id))
SELECT n_lines, count(*) AS orders, count(*) / (SELECT count(*) FROM ids) AS share FROM s GROUP BY 1 ORDER BY 1
