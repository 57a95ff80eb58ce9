-- Per card and month of the score export: rows, exact mean and highest score, tier of the mean.
WITH a AS (
    SELECT cc_num, strftime(trans_date_trans_time, '%Y-%m') AS month, count(*) AS n,
           sum(CAST(round(impulse_risk_score * 10) AS BIGINT)) AS tenths, max(impulse_risk_score) AS max_risk_score
    FROM txn_scores GROUP BY 1, 2)
SELECT cc_num, month, CAST(n AS BIGINT) AS n_txns, tenths / n / 10.0 AS mean_risk_score, max_risk_score,
       CASE WHEN tenths >= 600 * n THEN 'HIGH' WHEN tenths >= 350 * n THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM a
