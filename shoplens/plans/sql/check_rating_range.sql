-- Ratings outside 1 to 5.
SELECT 'reviews' AS table_name, 'range' AS rule, 'rating' AS column_name, CAST(rating AS VARCHAR) AS value, count(*) AS n_rows
FROM reviews WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5 GROUP BY rating
