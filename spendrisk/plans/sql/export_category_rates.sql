-- Flagged share per category of the exported rows, one decimal, highest first.
SELECT category, round_even(1000.0 * sum(impulse_label) / count(*), 0) / 10 AS impulse_pct, CAST(count(*) AS BIGINT) AS txn_count
FROM txn_scores GROUP BY category ORDER BY impulse_pct DESC, category
