-- Generated order headers: totals rolled up from the generated lines, weighted status, seed 42.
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
           FROM lines l JOIN catalogue c USING (product_id)),
tot AS (SELECT order_id, CAST(sum(subtotal) AS DECIMAL(18,2)) AS total_amount FROM priced GROUP BY 1)
SELECT CAST(order_id AS BIGINT) AS order_id,
       CAST(1 + CAST(('0x' || substr(md5('42|orders|customer|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % (SELECT c FROM s) AS BIGINT) AS customer_id,
       DATE '2025-11-13' - CAST(CAST(('0x' || substr(md5('42|orders|ordered|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 731 AS INTEGER) AS order_date,
       total_amount,
       CASE WHEN CAST(('0x' || substr(md5('42|orders|status|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 100 < 10 THEN 'Pending' WHEN CAST(('0x' || substr(md5('42|orders|status|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 100 < 30 THEN 'Processing'
            WHEN CAST(('0x' || substr(md5('42|orders|status|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 100 < 65 THEN 'Shipped' WHEN CAST(('0x' || substr(md5('42|orders|status|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 100 < 95 THEN 'Delivered' ELSE 'Cancelled' END AS status,
       printf('%d %s, %s, %s', 1 + CAST(('0x' || substr(md5('42|orders|house|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 9999,
              ['Oak', 'Maple', 'Cedar', 'Pine', 'Elm', 'Birch', 'Willow', 'Aspen', 'Hill', 'Lake', 'River', 'Park', 'Spring', 'Meadow', 'Forest', 'Sunset'][CAST(CAST(('0x' || substr(md5('42|orders|street|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 16 AS BIGINT) + 1] || ' ' ||
              ['Street', 'Avenue', 'Road', 'Lane', 'Drive', 'Court', 'Way', 'Place'][CAST(CAST(('0x' || substr(md5('42|orders|kind|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 8 AS BIGINT) + 1],
              ['Ashford', 'Brookfield', 'Clearwater', 'Dover', 'Easton', 'Fairview', 'Greenville', 'Hartwell', 'Irvington', 'Jamestown', 'Kingsport', 'Lakewood', 'Milford', 'Newport', 'Oakdale', 'Pinehurst', 'Riverside', 'Salem', 'Troy', 'Westfield'][CAST(CAST(('0x' || substr(md5('42|orders|city|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 20 AS BIGINT) + 1],
              ['AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY'][CAST(CAST(('0x' || substr(md5('42|orders|state|' || CAST(order_id AS VARCHAR)), 1, 15)) AS UBIGINT) % 50 AS BIGINT) + 1]) AS shipping_address
FROM tot
