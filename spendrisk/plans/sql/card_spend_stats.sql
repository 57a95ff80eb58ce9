-- Each card's row count, mean and sample deviation of amount over its whole history.
WITH c AS (@cleaned_feed)
SELECT CAST(card_id AS BIGINT) AS card_id, CAST(count(*) AS BIGINT) AS n_txns,
       avg(amt) AS card_mean_spend, coalesce(stddev_samp(amt), 0) AS card_std_spend
FROM c GROUP BY card_id
