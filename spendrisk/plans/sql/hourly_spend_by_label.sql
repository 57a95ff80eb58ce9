-- Mean amount per hour of day for ordinary and for flagged rows.
WITH l AS (@labelled_feed)
SELECT hour, coalesce(avg(amt) FILTER (WHERE impulse_label = 0), 0) AS normal_avg_amt,
       coalesce(avg(amt) FILTER (WHERE impulse_label = 1), 0) AS impulse_avg_amt
FROM l GROUP BY hour
