-- Category revenue and orders with case and space variants merged.
WITH li AS (SELECT DISTINCT * FROM order_items),
x AS (SELECT lower(trim(p.category)) AS category_key, p.category, li.order_id, CAST(CAST(li.subtotal AS VARCHAR) AS DECIMAL(18,2)) AS amount
      FROM li JOIN products p USING (product_id) WHERE li.order_id IN (SELECT order_id FROM shop_orders)),
g AS (SELECT category_key, sum(amount) AS total_revenue, count(DISTINCT order_id) AS orders_count,
             coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS spellings FROM x GROUP BY 1)
SELECT category_key, CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, orders_count,
       CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) + orders_count) // (2 * orders_count)) / 100.0 AS DECIMAL(28,2)) AS average_order_value,
       spellings
FROM g ORDER BY total_revenue DESC, category_key NULLS FIRST
