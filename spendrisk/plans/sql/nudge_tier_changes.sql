-- Cards whose tier by the new scores differs from that by the stored mean, with the new tier's advice.
WITH n AS (
    SELECT cc_num, count(*) AS n, sum(CAST(round(impulse_risk_score * 10) AS BIGINT)) AS tenths FROM txn_scores GROUP BY cc_num),
c AS (
    SELECT p.cc_num,
        CASE WHEN p.mean_risk_score >= 60 THEN 'HIGH' WHEN p.mean_risk_score >= 35 THEN 'MEDIUM' ELSE 'LOW' END AS old_tier,
        CASE WHEN tenths >= 600 * n THEN 'HIGH' WHEN tenths >= 350 * n THEN 'MEDIUM' ELSE 'LOW' END AS new_tier,
        p.mean_risk_score AS old_mean_risk, tenths / n / 10.0 AS new_mean_risk
    FROM card_risk_profiles p JOIN n USING (cc_num))
SELECT cc_num, old_tier, new_tier, old_mean_risk, new_mean_risk, CAST(nudge_no AS INTEGER) AS nudge_no, nudge
FROM c JOIN nudge_catalogue k ON k.risk_tier = new_tier WHERE old_tier <> new_tier
