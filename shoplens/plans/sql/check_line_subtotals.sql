-- Order lines whose subtotal is not unit price times quantity.
WITH li AS (SELECT DISTINCT order_item_id, order_id, quantity, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) AS unit_price,
                   CAST(CAST(subtotal AS VARCHAR) AS DECIMAL(18,2)) AS subtotal FROM order_items)
SELECT order_item_id, order_id, quantity, unit_price, subtotal, CAST(unit_price * quantity AS DECIMAL(28,2)) AS expected_subtotal
FROM li WHERE subtotal IS DISTINCT FROM CAST(unit_price * quantity AS DECIMAL(28,2))
