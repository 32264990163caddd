-- Orders inserted, updated and ignored per daily load batch.
WITH b AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, order_id FROM shop_orders),
f AS (SELECT order_id, min(load_day) AS first_day FROM b GROUP BY 1),
t AS (SELECT DISTINCT load_day, order_id FROM b),
c AS (SELECT t.load_day, count(*) FILTER (WHERE t.load_day = f.first_day) AS inserted,
             count(*) FILTER (WHERE t.load_day > f.first_day) AS updated FROM t JOIN f USING (order_id) GROUP BY 1),
n AS (SELECT load_day, count(*) AS n FROM b GROUP BY 1)
SELECT c.load_day, c.inserted, c.updated, n.n - c.inserted - c.updated AS ignored
FROM c JOIN n USING (load_day) ORDER BY 1
