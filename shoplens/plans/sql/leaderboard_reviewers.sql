-- The ten most active reviewers.
WITH c AS (
WITH rv AS (SELECT DISTINCT * FROM reviews), cust AS (SELECT DISTINCT * FROM customers),
r AS (SELECT customer_id, count(*) AS reviews_count, count(DISTINCT product_id) AS products_reviewed,
             sum(rating) AS rs, count(rating) AS rc FROM rv GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, r.reviews_count, r.products_reviewed,
       CASE WHEN r.rc > 0 THEN CAST(sign(r.rs) * ((200 * abs(r.rs) + r.rc) // (2 * r.rc)) / 100.0 AS DECIMAL(4,2)) END AS average_rating
FROM r JOIN cust c USING (customer_id)
ORDER BY reviews_count DESC, average_rating DESC NULLS LAST, customer_id
)
SELECT CAST(row_number() OVER (ORDER BY reviews_count DESC, average_rating DESC NULLS LAST, customer_id) AS INTEGER) AS position,
       customer_id, customer_name, reviews_count, products_reviewed, average_rating
FROM c ORDER BY position LIMIT 10
