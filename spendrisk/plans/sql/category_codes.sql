-- 0-based position of each distinct cleaned category in code-point order.
WITH c AS (@cleaned_feed), d AS (SELECT DISTINCT category FROM c)
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_enc FROM d
