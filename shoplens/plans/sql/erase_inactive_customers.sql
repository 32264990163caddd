-- Customers whose last validly dated activity is over a year before the reporting date.
WITH activity AS (
  SELECT customer_id, registration_date AS day FROM customers
  UNION ALL SELECT customer_id, order_date FROM shop_orders
  UNION ALL SELECT customer_id, review_date FROM reviews
), latest AS (
  SELECT customer_id, max(CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END) AS last_active
  FROM activity GROUP BY customer_id
)
SELECT customer_id, last_active, (SELECT count(shipping_address) FROM shop_orders o WHERE o.customer_id = l.customer_id) AS addresses_erased
FROM latest l WHERE last_active < DATE '2024-11-13' AND customer_id IN (SELECT customer_id FROM customers)
