-- Every profile with the one-line advice of its exact tier, or the empty string.
SELECT p.cc_num, p.risk_tier, coalesce(s.nudge, '') AS nudge
FROM card_risk_profiles p LEFT JOIN short_nudges s ON s.risk_tier = p.risk_tier
