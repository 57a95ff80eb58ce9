-- Flagged share per calendar month and category.
WITH l AS (@labelled_feed)
SELECT strftime(ts, '%Y-%m') AS month, category, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(impulse_label) AS BIGINT) AS impulse_count, 100.0 * sum(impulse_label) / count(*) AS impulse_pct
FROM l GROUP BY strftime(ts, '%Y-%m'), category
