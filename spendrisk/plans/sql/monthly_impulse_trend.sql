-- Flagged share of exported rows per calendar month, one decimal, months ascending.
SELECT strftime(trans_date_trans_time, '%Y-%m') AS month,
       CAST(sum(impulse_label) AS BIGINT) AS impulse_count, CAST(count(*) AS BIGINT) AS total_count,
       round_even(1000.0 * sum(impulse_label) / count(*), 0) / 10 AS impulse_pct
FROM txn_scores GROUP BY 1 ORDER BY 1
