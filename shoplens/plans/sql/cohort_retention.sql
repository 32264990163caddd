-- Registration-month cohorts and their ordering customers per month offset.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), c AS (
  SELECT DISTINCT customer_id, date_trunc('month', CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE)) AS cohort_start
  FROM customers WHERE regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(registration_date, '%Y-%m-%d') IS NOT NULL
), sizes AS (SELECT cohort_start, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (SELECT DISTINCT customer_id, date_trunc('month', day) AS m FROM d WHERE day IS NOT NULL),
g AS (
  SELECT c.cohort_start, CAST(datediff('month', c.cohort_start, act.m) AS INTEGER) AS "offset", count(*) AS active_customers
  FROM act JOIN c USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(g.cohort_start, '%Y-%m') AS cohort, g."offset", s.cohort_size, g.active_customers,
       g.active_customers / s.cohort_size AS retention
FROM g JOIN sizes s USING (cohort_start) ORDER BY 1, 2
