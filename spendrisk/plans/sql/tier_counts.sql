-- Cards per exact risk tier of the profile export; absent tiers show 0.
WITH tiers(risk_tier, o) AS (VALUES ('HIGH', 1), ('MEDIUM', 2), ('LOW', 3))
SELECT t.risk_tier, CAST(count(p.cc_num) AS BIGINT) AS n_cards
FROM tiers t LEFT JOIN card_risk_profiles p ON p.risk_tier = t.risk_tier
GROUP BY t.risk_tier, t.o ORDER BY t.o
