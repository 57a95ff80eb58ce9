-- Precision, recall and F1 of the exported scores, predicting impulsive above 50.
WITH k AS (
    SELECT count(*) FILTER (WHERE impulse_label = 1 AND impulse_risk_score > 50) AS tp,
           count(*) FILTER (WHERE impulse_label = 0 AND impulse_risk_score > 50) AS fp,
           count(*) FILTER (WHERE impulse_label = 1 AND NOT impulse_risk_score > 50) AS fn,
           count(*) FILTER (WHERE impulse_label = 0 AND NOT impulse_risk_score > 50) AS tn
    FROM txn_scores),
r AS (
    SELECT *,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
        tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n
    FROM k),
f AS (
    SELECT *,
        CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
        CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0
    FROM r)
SELECT 'Normal' AS class, CAST(p0 AS DOUBLE) AS precision, CAST(r0 AS DOUBLE) AS recall, CAST(f1_0 AS DOUBLE) AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'Impulse', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT 'weighted avg',
    CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
    CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
    CASE WHEN n > 0 THEN (f1_0 * s0 + f1_1 * s1) / n ELSE 0 END, n FROM f
