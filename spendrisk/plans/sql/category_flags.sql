-- Impulse and essential category flags of every cleaned row.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, category, is_impulse_cat, is_essential_cat FROM f
