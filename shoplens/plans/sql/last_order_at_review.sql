-- Each review with its author's order row loaded last by the end of the review's day.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END AS day FROM (SELECT DISTINCT * FROM reviews)
), o AS (SELECT *, loaded_at AT TIME ZONE 'UTC' AS loaded_utc FROM shop_orders)
SELECT r.review_id, r.customer_id, r.rating, o.order_id, o.loaded_at, s.status
FROM r LEFT JOIN o ON o.customer_id = r.customer_id AND o.loaded_utc < r.day + 1
LEFT JOIN (VALUES ('Pending'), ('Processing'), ('Shipped'), ('Delivered'), ('Cancelled')) s(status)
  ON lower(s.status) = lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g'))
QUALIFY row_number() OVER (PARTITION BY r.review_id ORDER BY o.loaded_at DESC NULLS LAST, o.order_id DESC) = 1
