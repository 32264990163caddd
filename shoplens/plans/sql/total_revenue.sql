-- All-time revenue over the latest version of every order.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
SELECT CAST(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue FROM cur
