-- Rolling mean and sample deviation of each card's last 7 and 30 amounts.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id,
       rolling_mean_7, rolling_std_7, rolling_mean_30, rolling_std_30
FROM f
