-- Exact area under the ROC curve of the exported scores; ties count one half.
WITH pos AS (SELECT impulse_risk_score AS s FROM txn_scores WHERE impulse_label = 1),
neg AS (SELECT impulse_risk_score AS s FROM txn_scores WHERE impulse_label = 0),
np AS (SELECT count(*) AS n FROM pos), nn AS (SELECT count(*) AS n FROM neg),
u AS (
    SELECT sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0 END) AS u
    FROM pos JOIN neg ON pos.s >= neg.s)
SELECT CAST(np.n AS BIGINT) AS n_pos, CAST(nn.n AS BIGINT) AS n_neg,
       CASE WHEN np.n > 0 AND nn.n > 0 THEN coalesce(u.u, 0) / (np.n * nn.n) END AS auc
FROM np, nn, u
