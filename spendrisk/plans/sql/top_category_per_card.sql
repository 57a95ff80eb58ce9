-- Each card's most frequent category; ties go to the smallest text.
WITH c AS (@cleaned_feed),
n AS (SELECT card_id, category, count(*) AS k FROM c GROUP BY card_id, category),
r AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY k DESC, category) AS rn FROM n)
SELECT CAST(card_id AS BIGINT) AS card_id, category AS top_category, CAST(k AS BIGINT) AS top_category_count FROM r WHERE rn = 1
