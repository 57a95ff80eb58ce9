-- Rule label of every cleaned transaction.
WITH l AS (@labelled_feed)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id,
       CAST(impulse_raw_score AS INTEGER) AS impulse_raw_score, CAST(impulse_label AS INTEGER) AS impulse_label
FROM l
