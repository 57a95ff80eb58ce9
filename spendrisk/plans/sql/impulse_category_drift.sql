-- Impulse-category share of each card's last ten rows.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id, impulse_cat_ratio_last10 FROM f
