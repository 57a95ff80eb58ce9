-- Card baseline over days before the 25th and the end-of-month spike flag.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id, eom_baseline, eom_spike FROM f
