-- Orders whose first row arrived more than seven days after the order day.
WITH f AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) = 1),
x AS (SELECT order_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
             loaded_at AS first_loaded_at FROM f)
SELECT order_id, order_date, first_loaded_at,
       CAST(floor((epoch_us(first_loaded_at) - epoch_us(CAST(order_date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS days_late
FROM x WHERE order_date IS NOT NULL
  AND floor((epoch_us(first_loaded_at) - epoch_us(CAST(order_date AS TIMESTAMP))) / 86400000000) > 7
