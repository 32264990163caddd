-- Per reviewed product: reviews at each rating, out-of-range, missing and mean.
WITH rv AS (SELECT DISTINCT * FROM reviews),
g AS (SELECT product_id,
  count(*) FILTER (WHERE rating = 1) AS n1, count(*) FILTER (WHERE rating = 2) AS n2,
  count(*) FILTER (WHERE rating = 3) AS n3, count(*) FILTER (WHERE rating = 4) AS n4,
  count(*) FILTER (WHERE rating = 5) AS n5,
  count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS out_of_range,
  count(*) FILTER (WHERE rating IS NULL) AS missing, count(*) AS reviews_count,
  sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS rs, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rc
  FROM rv GROUP BY 1)
SELECT product_id, n1, n2, n3, n4, n5, out_of_range, missing, reviews_count, CASE WHEN rc > 0 THEN CAST(sign(rs) * ((200 * abs(rs) + rc) // (2 * rc)) / 100.0 AS DECIMAL(3,2)) END AS average_rating FROM g
