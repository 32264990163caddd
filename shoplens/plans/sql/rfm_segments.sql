-- Recency, frequency and spend quintile scores per ordering customer.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), c AS (SELECT DISTINCT customer_id FROM customers),
b AS (SELECT customer_id, CAST(DATE '2025-11-13' - max(day) AS INTEGER) AS recency_days, count(*) AS frequency,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS monetary
      FROM d WHERE day IS NOT NULL AND day <= DATE '2025-11-13' AND customer_id IN (SELECT customer_id FROM c) GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n,
             row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1 AS pr,
             row_number() OVER (ORDER BY frequency, customer_id) - 1 AS pf,
             row_number() OVER (ORDER BY monetary, customer_id) - 1 AS pm FROM b)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(CASE WHEN pr < (n % 5) * (n // 5 + 1) THEN pr // (n // 5 + 1) + 1 ELSE (n % 5) + (pr - (n % 5) * (n // 5 + 1)) // (n // 5) + 1 END AS INTEGER) AS r_score,
  CAST(CASE WHEN pf < (n % 5) * (n // 5 + 1) THEN pf // (n // 5 + 1) + 1 ELSE (n % 5) + (pf - (n % 5) * (n // 5 + 1)) // (n // 5) + 1 END AS INTEGER) AS f_score,
  CAST(CASE WHEN pm < (n % 5) * (n // 5 + 1) THEN pm // (n // 5 + 1) + 1 ELSE (n % 5) + (pm - (n % 5) * (n // 5 + 1)) // (n // 5) + 1 END AS INTEGER) AS m_score
FROM r
