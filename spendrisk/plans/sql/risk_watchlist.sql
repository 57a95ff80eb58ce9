-- Top five riskiest profiles with a shortened card number and one-line advice.
WITH top AS (
    SELECT *, row_number() OVER (ORDER BY mean_risk_score DESC, cc_num) AS rk
    FROM card_risk_profiles ORDER BY mean_risk_score DESC, cc_num LIMIT 5)
SELECT CAST(rk AS INTEGER) AS rank, substr(CAST(cc_num AS VARCHAR), 1, 14) || '...' AS card_masked, top.risk_tier,
       mean_risk_score, 100 * impulse_ratio AS impulse_pct, total_spend, coalesce(s.nudge, '') AS nudge
FROM top LEFT JOIN short_nudges s ON s.risk_tier = top.risk_tier
ORDER BY rk
