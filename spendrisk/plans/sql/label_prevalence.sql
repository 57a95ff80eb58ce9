-- Number and percentage of cleaned rows the rule flags.
WITH l AS (@labelled_feed)
SELECT CAST(sum(impulse_label) AS BIGINT) AS impulse_txns, 100.0 * avg(impulse_label) AS impulse_pct FROM l
