-- Rows of the card in the six hours up to and including each row, in history order.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id, CAST(txn_velocity_6h AS BIGINT) AS txn_velocity_6h FROM f
