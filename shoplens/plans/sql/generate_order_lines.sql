-- Generated order lines: allocated line ids, stepped products from the generated catalogue, seed 42.
WITH s AS (SELECT (SELECT count(DISTINCT order_id) FROM shop_orders) AS n, (SELECT count(DISTINCT order_item_id) FROM order_items) AS t,
                  (SELECT count(*) FROM products) AS p, (SELECT count(DISTINCT customer_id) FROM customers) AS c),
alloc AS (SELECT range + 1 AS order_id, (CAST(range AS HUGEINT) * s.t) // s.n + 1 AS first_id, (CAST(range + 1 AS HUGEINT) * s.t) // s.n AS last_id, s.p
          FROM s, range(0, s.n)),
prices AS (SELECT range AS product_id, (CAST(('0x' || substr(md5('42|products|price|' || CAST(range AS VARCHAR)), 1, 15)) AS UBIGINT)) AS h
           FROM s, range(1, s.p + 1)),
catalogue AS (SELECT product_id, CAST(CAST((500 + h % 49501) // 100 AS VARCHAR) || '.' || lpad(CAST((500 + h % 49501) % 100 AS VARCHAR), 2, '0') AS DECIMAL(18,2)) AS price FROM prices),
pos AS (SELECT a.order_id, a.p, x.line AS order_item_id, x.line - a.first_id AS k
        FROM alloc a, LATERAL (SELECT unnest(range(CAST(a.first_id AS BIGINT), CAST(a.last_id AS BIGINT) + 1)) AS line) x),
lines AS (
  SELECT order_item_id, order_id,
         CAST(((CAST(('0x' || substr(md5('42|order_items|start|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % p) + k * (1 + CAST(('0x' || substr(md5('42|order_items|step|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % greatest(1, p // 5))) % p + 1 AS BIGINT) AS product_id,
         CAST(1 + CAST(('0x' || substr(md5('42|order_items|quantity|' || CAST(order_item_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 4 AS INTEGER) AS quantity
  FROM pos),
priced AS (SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, c.price AS unit_price,
                  CAST(c.price * l.quantity AS DECIMAL(18,2)) AS subtotal
           FROM lines l JOIN catalogue c USING (product_id))
SELECT CAST(order_item_id AS BIGINT) AS order_item_id, CAST(order_id AS BIGINT) AS order_id, product_id, quantity, unit_price, subtotal
FROM priced
