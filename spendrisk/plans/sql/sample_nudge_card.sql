-- The lowest HIGH-tier card (else the lowest card) with its tier's three messages.
WITH chosen AS (
    SELECT * FROM card_risk_profiles
    ORDER BY CASE WHEN risk_tier = 'HIGH' THEN 0 ELSE 1 END, cc_num LIMIT 1),
eff AS (
    SELECT chosen.*, CASE WHEN risk_tier IN (SELECT risk_tier FROM nudge_catalogue) THEN risk_tier ELSE 'LOW' END AS tier
    FROM chosen)
SELECT eff.cc_num, eff.risk_tier, CAST(n.nudge_no AS INTEGER) AS nudge_no, n.nudge, eff.mean_risk_score,
       100 * eff.impulse_ratio AS impulse_pct
FROM eff JOIN nudge_catalogue n ON n.risk_tier = eff.tier ORDER BY n.nudge_no
