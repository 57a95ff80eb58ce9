-- The six impulse criteria of every cleaned row.
WITH l AS (@labelled_feed)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id,
       c_impulse_cat, c_high_zscore, c_night_or_weekend, c_velocity, c_rapid_repeat, c_eom_spike
FROM l
