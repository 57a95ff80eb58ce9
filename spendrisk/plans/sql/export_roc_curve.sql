-- ROC points of the exported scores: the origin, then one per distinct score descending.
WITH d AS (SELECT DISTINCT impulse_risk_score AS s FROM txn_scores),
t AS (SELECT count(*) FILTER (WHERE impulse_label = 1) AS p, count(*) FILTER (WHERE impulse_label = 0) AS n FROM txn_scores),
pts AS (
    SELECT d.s,
        (SELECT count(*) FROM txn_scores x WHERE x.impulse_label = 1 AND x.impulse_risk_score >= d.s) AS tp,
        (SELECT count(*) FROM txn_scores x WHERE x.impulse_label = 0 AND x.impulse_risk_score >= d.s) AS fp
    FROM d)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY s DESC) AS INTEGER), s,
       CASE WHEN t.n > 0 THEN fp / t.n END, CASE WHEN t.p > 0 THEN tp / t.p END
FROM pts, t
