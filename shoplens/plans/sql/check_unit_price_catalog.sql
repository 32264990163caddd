-- Lines sold at a unit price other than the catalogue price.
WITH li AS (SELECT DISTINCT order_item_id, product_id, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) AS unit_price FROM order_items),
p AS (SELECT product_id, CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS catalog_price FROM products WHERE price IS NOT NULL)
SELECT li.order_item_id, li.product_id, li.unit_price, p.catalog_price,
       CAST(((2 * CAST(li.unit_price * 100 AS HUGEINT) * 10000 + CAST(p.catalog_price * 100 AS HUGEINT)) // (2 * CAST(p.catalog_price * 100 AS HUGEINT))) / 10000.0 AS DECIMAL(10,4)) AS ratio
FROM li JOIN p USING (product_id) WHERE li.unit_price <> p.catalog_price
