-- Exact email texts held by more than one customers row.
SELECT 'customers' AS table_name, 'unique' AS rule, 'email' AS column_name, email AS value, count(*) AS n_rows
FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
