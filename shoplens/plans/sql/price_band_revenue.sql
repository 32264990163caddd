-- True line revenue by catalogue price band.
WITH li AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT product_id, CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price FROM products),
b AS (SELECT li.*, CASE WHEN p.price < 25 THEN 'under 25' WHEN p.price < 100 THEN '25-100'
                        WHEN p.price < 250 THEN '100-250' WHEN p.price IS NOT NULL THEN '250 and over' END AS price_band,
             CASE WHEN p.price < 25 THEN 0 WHEN p.price < 100 THEN 1 WHEN p.price < 250 THEN 2 WHEN p.price IS NOT NULL THEN 3 END AS o
      FROM li JOIN p USING (product_id))
SELECT price_band, CAST(sum(CAST(CAST(subtotal AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS products_sold, count(*) AS lines
FROM b GROUP BY price_band, o ORDER BY o NULLS LAST
