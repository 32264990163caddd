-- Generated reviews 1..n (n = distinct review ids) by uniform customers of uniform products, seed 42.
WITH s AS (SELECT (SELECT count(DISTINCT review_id) FROM reviews) AS n, (SELECT count(DISTINCT customer_id) FROM customers) AS c,
                  (SELECT count(*) FROM products) AS p),
ids AS (SELECT range AS id, s.c, s.p FROM s, range(1, s.n + 1)),
r AS (SELECT *, (12 + CAST(('0x' || substr(md5('42|reviews|text-len|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 14) AS n_words FROM ids)
SELECT CAST(id AS BIGINT) AS review_id,
       CAST(1 + CAST(('0x' || substr(md5('42|reviews|product|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % p AS BIGINT) AS product_id,
       CAST(1 + CAST(('0x' || substr(md5('42|reviews|customer|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % c AS BIGINT) AS customer_id,
       CAST((1 + CAST(('0x' || substr(md5('42|reviews|rating|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 5) AS INTEGER) AS rating,
       array_to_string(list_transform(range(1, CAST(n_words AS BIGINT) + 1), lambda i: ['quality', 'great', 'value', 'fast', 'shipping', 'sturdy', 'works', 'well', 'easy', 'use', 'love', 'it', 'would', 'buy', 'again', 'poor', 'broke', 'after', 'week', 'size', 'fits', 'color', 'as', 'described', 'price', 'good', 'item', 'arrived', 'late', 'happy', 'with', 'purchase', 'not', 'worth', 'the', 'money', 'recommend', 'daily', 'design', 'solid'][CAST(CAST(('0x' || substr(md5('42|reviews|text|' || CAST(id AS VARCHAR) || '#' || CAST(i AS VARCHAR)), 1, 15)) AS UBIGINT) % 40 AS BIGINT) + 1]), ' ') AS review_text,
       DATE '2025-11-13' - CAST((0 + CAST(('0x' || substr(md5('42|reviews|reviewed|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 731) AS INTEGER) AS review_date
FROM r
