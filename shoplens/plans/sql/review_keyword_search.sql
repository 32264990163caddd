-- Reviews mentioning a complaint keyword as a whole word.
WITH rv AS (SELECT DISTINCT review_id, product_id, rating, review_text FROM reviews WHERE review_text IS NOT NULL),
m AS (SELECT review_id, product_id, rating,
             list_sort(list_distinct(list_filter(regexp_extract_all(lower(review_text), '\p{L}+'),
                                                 lambda x: x IN ('broken', 'refund', 'leaking', 'returned')))) AS matched FROM rv)
SELECT * FROM m WHERE len(matched) > 0
