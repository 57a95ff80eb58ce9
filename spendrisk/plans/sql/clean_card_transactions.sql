-- The six cleaned fields of every usable record.
WITH c AS (@cleaned_feed)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id, ts, amt, category, gender FROM c
