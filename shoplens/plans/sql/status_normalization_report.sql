-- Stored status spellings with their canonical status and row counts.
WITH g AS (SELECT status AS stored_status, count(*) AS n_rows FROM shop_orders GROUP BY 1),
c AS (SELECT *, CASE lower(trim(stored_status)) WHEN 'pending' THEN 'Pending' WHEN 'processing' THEN 'Processing'
    WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' END AS canonical_status FROM g)
SELECT stored_status, canonical_status, n_rows, coalesce(stored_status = canonical_status, false) AS is_canonical
FROM c ORDER BY canonical_status NULLS FIRST, stored_status NULLS FIRST
