-- Products on at least one percent of all order lines, with their line counts.
SELECT product_id, CAST(count(*) AS DOUBLE) AS lines_estimate FROM order_items WHERE product_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)
