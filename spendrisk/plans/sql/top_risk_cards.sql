-- The ten profiles with the highest mean risk score, ties by lower card number.
SELECT CAST(row_number() OVER (ORDER BY mean_risk_score DESC, cc_num) AS INTEGER) AS rank,
       cc_num, mean_risk_score, risk_tier, impulse_ratio, total_spend, impulse_spend, top_category
FROM card_risk_profiles ORDER BY mean_risk_score DESC, cc_num LIMIT 10
