-- Generated products 1..n (n = rows of the given table), seed 42.
WITH ids AS (SELECT range AS id FROM range(1, (SELECT count(*) FROM products) + 1)),
p AS (SELECT id, (500 + CAST(('0x' || substr(md5('42|products|price|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 49501) AS cents, (8 + CAST(('0x' || substr(md5('42|products|description-len|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 9) AS n_words FROM ids)
SELECT CAST(id AS BIGINT) AS product_id,
       ['Compact', 'Deluxe', 'Eco', 'Smart', 'Classic', 'Portable', 'Premium', 'Rugged', 'Slim', 'Wireless', 'Modular', 'Ergonomic'][CAST(CAST(('0x' || substr(md5('42|products|adjective|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 12 AS BIGINT) + 1] || ' ' || ['Lamp', 'Kettle', 'Backpack', 'Speaker', 'Blender', 'Jacket', 'Notebook', 'Drill', 'Helmet', 'Mixer', 'Charger', 'Chair', 'Bottle', 'Watch', 'Puzzle', 'Brush'][CAST(CAST(('0x' || substr(md5('42|products|noun|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 16 AS BIGINT) + 1] AS product_name,
       ['Audio', 'Bakeware', 'Camping', 'Cycling', 'Gardening', 'Lighting', 'Luggage', 'Pet Care', 'Stationery', 'Tools'][CAST(CAST(('0x' || substr(md5('42|products|category|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 10 AS BIGINT) + 1] AS category,
       CAST(CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0') AS DECIMAL(18,2)) AS price,
       CAST((0 + CAST(('0x' || substr(md5('42|products|stock|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 501) AS INTEGER) AS stock_quantity,
       ['Alder Goods', 'Birch Trading', 'Cedar Supply', 'Dogwood Imports', 'Elm Wholesale', 'Fir & Sons'][CAST(CAST(('0x' || substr(md5('42|products|supplier|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 6 AS BIGINT) + 1] AS supplier,
       array_to_string(list_transform(range(1, CAST(n_words AS BIGINT) + 1), lambda i: ['quality', 'great', 'value', 'fast', 'shipping', 'sturdy', 'works', 'well', 'easy', 'use', 'love', 'it', 'would', 'buy', 'again', 'poor', 'broke', 'after', 'week', 'size', 'fits', 'color', 'as', 'described', 'price', 'good', 'item', 'arrived', 'late', 'happy', 'with', 'purchase', 'not', 'worth', 'the', 'money', 'recommend', 'daily', 'design', 'solid'][CAST(CAST(('0x' || substr(md5('42|products|description|' || CAST(id AS VARCHAR) || '#' || CAST(i AS VARCHAR)), 1, 15)) AS UBIGINT) % 40 AS BIGINT) + 1]), ' ') AS description
FROM p
