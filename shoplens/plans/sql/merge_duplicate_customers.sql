-- One record per email, with the figures of all its records.
WITH c AS (
  SELECT *, min(customer_id) OVER (PARTITION BY coalesce(nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), ''), '#' || customer_id)) AS kept
  FROM (SELECT DISTINCT * FROM customers)
), o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), spent AS (
  SELECT kept, count(*) AS n, sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2))) AS total FROM o JOIN c USING (customer_id) GROUP BY kept
), written AS (
  SELECT kept, count(*) AS n FROM (SELECT DISTINCT * FROM reviews) JOIN c USING (customer_id) GROUP BY kept
), phones AS (
  SELECT kept, phone FROM c WHERE phone IS NOT NULL QUALIFY row_number() OVER (PARTITION BY kept ORDER BY customer_id) = 1
), places AS (
  SELECT kept, address, city, state, zip_code FROM c WHERE coalesce(address, city, state, CAST(zip_code AS VARCHAR)) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kept ORDER BY customer_id) = 1
), ids AS (
  SELECT kept, coalesce(list(customer_id ORDER BY customer_id) FILTER (customer_id <> kept), []::BIGINT[]) AS merged_ids FROM c GROUP BY kept
)
SELECT c.customer_id, merged_ids, first_name, last_name, email, phones.phone, places.address, places.city, places.state, places.zip_code,
       registration_date, coalesce(spent.n, 0) AS orders_count, CAST(coalesce(spent.total, 0) AS DECIMAL(28,2)) AS total_spent,
       coalesce(written.n, 0) AS reviews_count
FROM c JOIN ids USING (kept) LEFT JOIN spent USING (kept) LEFT JOIN written USING (kept) LEFT JOIN phones USING (kept) LEFT JOIN places USING (kept)
WHERE c.customer_id = kept
