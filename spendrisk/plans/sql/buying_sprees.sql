-- Groups of three or more purchases within six hours, joined where they share a purchase.
WITH l AS (@labelled_feed),
g AS (SELECT card_id, seq_no - txn_velocity_6h + 1 AS lo, seq_no AS hi FROM l WHERE txn_velocity_6h >= 3),
s AS (SELECT *, max(hi) OVER (PARTITION BY card_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM g),
n AS (SELECT *, sum(CAST(before IS NULL OR lo > before AS INTEGER)) OVER (PARTITION BY card_id ORDER BY lo, hi) AS spree FROM s),
b AS (SELECT card_id, spree, min(lo) AS lo, max(hi) AS hi FROM n GROUP BY card_id, spree)
SELECT CAST(arg_min(txn_id, seq_no) AS BIGINT) AS first_txn_id, CAST(b.card_id AS BIGINT) AS card_id, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(count(*) AS BIGINT) AS n_txns, sum(round(amt * 100)) / 100.0 AS spend, CAST(sum(impulse_label) AS BIGINT) AS impulse_count
FROM b JOIN l ON l.card_id = b.card_id AND l.seq_no BETWEEN b.lo AND b.hi
GROUP BY b.card_id, b.spree
