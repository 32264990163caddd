-- Review count and in-range rating totals per product, each review id once.
WITH rv AS (SELECT DISTINCT * FROM reviews),
g AS (SELECT product_id, count(*) AS reviews_count, coalesce(sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5), 0) AS rs,
             count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rc FROM rv GROUP BY 1)
SELECT product_id, reviews_count, CAST(rs AS BIGINT) AS rating_sum, rc AS rated_count,
       CASE WHEN rc > 0 THEN CAST(((200 * rs + rc) // (2 * rc)) / 100.0 AS DECIMAL(3,2)) END AS average_rating
FROM g
