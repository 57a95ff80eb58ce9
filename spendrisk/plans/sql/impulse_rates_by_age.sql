-- Flagged share and spend by completed years from birth to purchase.
WITH l AS (@labelled_feed),
b AS (SELECT *, CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dob AS DATE) END AS born FROM l),
a AS (SELECT *, CASE WHEN born <= CAST(ts AS DATE)
    THEN CAST(year(ts) - year(born) - CAST(strftime(ts, '%m%d') < strftime(born, '%m%d') AS INTEGER) AS INTEGER) END AS age FROM b)
SELECT age, count(DISTINCT card_id) AS n_cards, count(*) AS txn_count, CAST(sum(impulse_label) AS BIGINT) AS impulse_count,
       100.0 * sum(impulse_label) / count(*) AS impulse_pct, sum(round(amt * 100)) / 100.0 AS spend,
       coalesce(sum(round(amt * 100)) FILTER (WHERE impulse_label = 1), 0) / 100.0 AS impulse_spend
FROM a GROUP BY age
