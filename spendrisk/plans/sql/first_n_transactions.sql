-- The 300,000 records with the smallest row_index, cleaned.
WITH card_txns AS (SELECT * FROM card_txns ORDER BY row_index LIMIT 300000),
c AS (@cleaned_feed)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id, ts FROM c
