-- Every profile with its tier's ordered messages; unknown tiers take the LOW ones.
WITH eff AS (
    SELECT cc_num, risk_tier,
           CASE WHEN risk_tier IN (SELECT risk_tier FROM nudge_catalogue) THEN risk_tier ELSE 'LOW' END AS tier
    FROM card_risk_profiles)
SELECT eff.cc_num, eff.risk_tier, CAST(n.nudge_no AS INTEGER) AS nudge_no, n.nudge
FROM eff JOIN nudge_catalogue n ON n.risk_tier = eff.tier
