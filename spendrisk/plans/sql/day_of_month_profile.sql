-- Mean amount and flagged share per day of month, marking days 25 and later.
WITH l AS (@labelled_feed)
SELECT day, avg(amt) AS avg_amt, 100.0 * avg(impulse_label) AS impulse_pct, CAST(day >= 25 AS INTEGER) AS is_end_of_month
FROM l GROUP BY day
