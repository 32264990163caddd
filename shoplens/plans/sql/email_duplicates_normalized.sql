-- Customers grouped by trimmed, lower-cased email.
WITH k AS (SELECT DISTINCT customer_id, lower(trim(email)) AS email_key FROM customers WHERE email IS NOT NULL)
SELECT email_key, count(*) AS n_customers, list_sort(list(customer_id)) AS customer_ids
FROM k GROUP BY 1 HAVING count(*) >= 2
