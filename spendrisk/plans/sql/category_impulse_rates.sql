-- Share of flagged rows per cleaned category.
WITH l AS (@labelled_feed)
SELECT category, 100.0 * avg(impulse_label) AS impulse_pct, CAST(count(*) AS BIGINT) AS txn_count
FROM l GROUP BY category
