-- Every selling category with money as currency text.
WITH c AS (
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
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, category NULLS FIRST) AS INTEGER) AS position, category,
       '$' || format('{:,.2f}', total_revenue) AS total_revenue, orders_count AS orders,
       '$' || format('{:,.2f}', average_order_value) AS average_order_value
FROM c ORDER BY position
