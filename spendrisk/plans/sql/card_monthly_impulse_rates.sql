-- Per card and calendar month: rows, flagged rows, their share, spend and flagged spend.
WITH l AS (@labelled_feed)
SELECT CAST(card_id AS BIGINT) AS card_id, strftime(ts, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(impulse_label) AS BIGINT) AS impulse_count, 100.0 * sum(impulse_label) / count(*) AS impulse_pct,
       sum(round(amt * 100)) / 100.0 AS spend,
       coalesce(sum(round(amt * 100)) FILTER (WHERE impulse_label = 1), 0) / 100.0 AS impulse_spend
FROM l GROUP BY card_id, strftime(ts, '%Y-%m')
