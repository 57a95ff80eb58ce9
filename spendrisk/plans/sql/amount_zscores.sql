-- Distance of each amount from the card's last-30-row mean, in deviations.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id, amt_zscore FROM f
