-- Position of each row in its card's (ts, txn_id) history, and the card's row count.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(card_id AS BIGINT) AS card_id, ts,
       CAST(seq_no AS BIGINT) AS seq_no, CAST(n_in_card AS BIGINT) AS n_in_card
FROM f
