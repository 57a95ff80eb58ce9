-- Purchases, spend and flagged purchases per card, with all deliveries and with the first of each alone.
WITH a AS (@labelled_feed),
firsts AS (SELECT min(c.txn_id) AS txn_id FROM (@cleaned_feed) c JOIN card_txns t ON t.row_index = c.txn_id GROUP BY c.card_id, t.trans_num),
once AS (
    WITH card_txns AS (SELECT * FROM main.card_txns WHERE row_index IN (SELECT txn_id FROM firsts))
    SELECT * FROM (@labelled_feed)
),
x AS (SELECT card_id, count(*) AS n, sum(round(amt * 100)) / 100.0 AS spend, sum(impulse_label) AS flagged FROM a GROUP BY card_id),
y AS (SELECT card_id, count(*) AS n, sum(round(amt * 100)) / 100.0 AS spend, sum(impulse_label) AS flagged FROM once GROUP BY card_id)
SELECT CAST(x.card_id AS BIGINT) AS card_id, CAST(x.n AS BIGINT) AS txn_count, CAST(y.n AS BIGINT) AS txn_count_once,
       x.spend, y.spend AS spend_once, CAST(x.flagged AS BIGINT) AS impulse_count, CAST(y.flagged AS BIGINT) AS impulse_count_once
FROM x JOIN y USING (card_id)
