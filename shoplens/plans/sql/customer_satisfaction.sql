-- Review totals: all reviews, review-weighted mean of reviewers' rounded means, top reviewer.
WITH c AS (
WITH rv AS (SELECT DISTINCT * FROM reviews), cust AS (SELECT DISTINCT * FROM customers),
r AS (SELECT customer_id, count(*) AS reviews_count, count(DISTINCT product_id) AS products_reviewed,
             sum(rating) AS rs, count(rating) AS rc FROM rv GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, r.reviews_count, r.products_reviewed,
       CASE WHEN r.rc > 0 THEN CAST(sign(r.rs) * ((200 * abs(r.rs) + r.rc) // (2 * r.rc)) / 100.0 AS DECIMAL(4,2)) END AS average_rating
FROM r JOIN cust c USING (customer_id)
ORDER BY reviews_count DESC, average_rating DESC NULLS LAST, customer_id
),
s AS (SELECT sum(reviews_count) AS total, sum(CASE WHEN average_rating IS NOT NULL THEN average_rating * reviews_count END) AS w FROM c),
top AS (SELECT * FROM c ORDER BY reviews_count DESC, average_rating DESC NULLS LAST, customer_id LIMIT 1)
SELECT CAST(s.total AS BIGINT) AS total_reviews,
       CAST(sign(s.w) * ((2 * abs(CAST(s.w * 100 AS HUGEINT)) + s.total) // (2 * s.total)) / 100.0 AS DECIMAL(4,2)) AS average_rating,
       (SELECT customer_name FROM top) AS top_reviewer_name, (SELECT reviews_count FROM top) AS top_reviewer_reviews
FROM s WHERE s.total IS NOT NULL
