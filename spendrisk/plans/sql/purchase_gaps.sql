-- Seconds since the card's previous row and the rapid-repeat flag.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id,
       CAST(time_since_last_txn AS BIGINT) AS time_since_last_txn, rapid_repeat
FROM f
