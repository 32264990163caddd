-- Customer and product pairs with two or more distinct reviews.
WITH rv AS (SELECT DISTINCT * FROM reviews)
SELECT customer_id, product_id, count(*) AS n_reviews, list(review_id ORDER BY review_id) AS review_ids,
       list(rating ORDER BY review_id) AS ratings
FROM rv GROUP BY 1, 2 HAVING count(*) >= 2
