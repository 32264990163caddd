-- Twenty most frequent words per rating, with the reviews holding them.
WITH rv AS (SELECT DISTINCT review_id, rating, review_text FROM reviews WHERE review_text IS NOT NULL AND rating BETWEEN 1 AND 5),
w AS (SELECT review_id, rating, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word FROM rv),
g AS (SELECT rating, word, count(*) AS count, count(DISTINCT review_id) AS reviews FROM w GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY rating ORDER BY count DESC, word) AS INTEGER) AS rank FROM g)
SELECT rating, rank, word, count, reviews FROM r WHERE rank <= 20
