-- Review volume and ratings per stored category.
WITH rv AS (SELECT DISTINCT * FROM reviews),
g AS (SELECT p.category, count(*) AS reviews_count, count(DISTINCT rv.product_id) AS products_reviewed,
             sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS rs, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rc,
             count(*) FILTER (WHERE rating BETWEEN 1 AND 2) AS low
      FROM rv JOIN products p USING (product_id) GROUP BY 1)
SELECT category, reviews_count, products_reviewed, CASE WHEN rc > 0 THEN CAST(sign(rs) * ((200 * abs(rs) + rc) // (2 * rc)) / 100.0 AS DECIMAL(3,2)) END AS average_rating,
       CASE WHEN rc > 0 THEN low / rc END AS low_share
FROM g ORDER BY category NULLS FIRST
