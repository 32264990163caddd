-- One profile row per customer.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), o AS (SELECT customer_id, count(*) AS n, sum(amount) AS s, min(day) AS f, max(day) AS l FROM d GROUP BY 1),
rv AS (SELECT DISTINCT * FROM reviews),
r AS (SELECT customer_id, count(*) AS n, sum(rating) AS rs, count(rating) AS rc FROM rv GROUP BY 1)
SELECT c.customer_id, coalesce(o.n, 0) AS orders_count, CAST(coalesce(o.s, 0) AS DECIMAL(28,2)) AS total_spent,
       o.f AS first_order_date, o.l AS last_order_date, coalesce(r.n, 0) AS reviews_count,
       CASE WHEN r.rc > 0 THEN CAST(sign(r.rs) * ((200 * abs(r.rs) + r.rc) // (2 * r.rc)) / 100.0 AS DECIMAL(4,2)) END AS average_rating
FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN o USING (customer_id) LEFT JOIN r USING (customer_id)
