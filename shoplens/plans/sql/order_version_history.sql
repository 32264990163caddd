-- Versions of each order by load time, with what differs from the version before.
WITH v AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
         lag(customer_id) OVER w AS c, lag(order_date) OVER w AS d, lag(total_amount) OVER w AS t,
         lag(status) OVER w AS s, lag(shipping_address) OVER w AS a
  FROM (SELECT DISTINCT * FROM shop_orders) WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT order_id, CAST(version AS INTEGER) AS version, loaded_at AS valid_from, valid_to,
       customer_id, order_date, total_amount, status, shipping_address,
       CASE WHEN version = 1 THEN []::VARCHAR[] ELSE list_filter([
         CASE WHEN customer_id IS DISTINCT FROM c THEN 'customer_id' END,
         CASE WHEN order_date IS DISTINCT FROM d THEN 'order_date' END,
         CASE WHEN total_amount IS DISTINCT FROM t THEN 'total_amount' END,
         CASE WHEN status IS DISTINCT FROM s THEN 'status' END,
         CASE WHEN shipping_address IS DISTINCT FROM a THEN 'shipping_address' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM v
