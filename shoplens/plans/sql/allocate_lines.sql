-- Contiguous line ids of T lines spread over N orders, counts differing by at most one.
WITH s AS (SELECT (SELECT count(DISTINCT order_id) FROM shop_orders) AS n, (SELECT count(DISTINCT order_item_id) FROM order_items) AS t),
i AS (SELECT range AS i FROM s, range(0, s.n))
SELECT CAST(i + 1 AS BIGINT) AS order_number, CAST((CAST(i AS HUGEINT) * t) // n + 1 AS BIGINT) AS first_line_id,
       CAST((CAST(i + 1 AS HUGEINT) * t) // n AS BIGINT) AS last_line_id,
       CAST((CAST(i + 1 AS HUGEINT) * t) // n - (CAST(i AS HUGEINT) * t) // n AS INTEGER) AS n_lines
FROM i, s
