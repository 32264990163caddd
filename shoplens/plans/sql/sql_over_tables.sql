-- Current orders and revenue per status (first letter upper-cased) for totals of at least 100.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
x AS (SELECT upper(substr(trim(status), 1, 1)) || lower(substr(trim(status), 2)) AS status,
             CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount FROM cur WHERE total_amount >= 100)
SELECT status, count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM x GROUP BY 1 ORDER BY 1 NULLS FIRST
