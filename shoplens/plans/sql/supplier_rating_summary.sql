-- Reviews, products reviewed and mean in-range rating per supplier.
WITH rv AS (SELECT DISTINCT * FROM reviews),
g AS (SELECT p.supplier, count(*) AS reviews_count, count(DISTINCT rv.product_id) AS products_reviewed,
             sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS rs, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rc
      FROM rv JOIN products p USING (product_id) GROUP BY 1)
SELECT supplier, reviews_count, products_reviewed,
       CASE WHEN rc > 0 THEN CAST(((200 * rs + rc) // (2 * rc)) / 100.0 AS DECIMAL(3,2)) END AS average_rating
FROM g ORDER BY supplier NULLS FIRST
