-- Ordered label and value arrays of the monthly, category and tier charts.
WITH m AS (
    SELECT strftime(trans_date_trans_time, '%Y-%m') AS month,
           round_even(100.0 * sum(impulse_label) / count(*) * 10, 0) / 10 AS pct
    FROM txn_scores GROUP BY 1),
c AS (
    SELECT category, round_even(100.0 * avg(impulse_label) * 10, 0) / 10 AS pct FROM txn_scores GROUP BY category)
SELECT (SELECT list(month ORDER BY month) FROM m) AS month_labels,
       (SELECT list(pct ORDER BY month) FROM m) AS month_values,
       (SELECT list(category ORDER BY pct DESC, category) FROM c) AS category_labels,
       (SELECT list(pct ORDER BY pct DESC, category) FROM c) AS category_values,
       [CAST((SELECT count(*) FROM card_risk_profiles WHERE risk_tier = 'HIGH') AS BIGINT),
        CAST((SELECT count(*) FROM card_risk_profiles WHERE risk_tier = 'MEDIUM') AS BIGINT),
        CAST((SELECT count(*) FROM card_risk_profiles WHERE risk_tier = 'LOW') AS BIGINT)] AS tier_values
