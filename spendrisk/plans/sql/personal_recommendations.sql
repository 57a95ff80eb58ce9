-- Tier, key trigger and the tier's messages of every card.
WITH l AS (@labelled_feed),
t AS (
    SELECT card_id, impulse_label, 1 AS place, 'night' AS trigger, is_night AS fire FROM l
    UNION ALL SELECT card_id, impulse_label, 2, 'weekend', is_weekend FROM l
    UNION ALL SELECT card_id, impulse_label, 3, 'eom_spike', eom_spike FROM l
    UNION ALL SELECT card_id, impulse_label, 4, 'rapid_repeat', rapid_repeat FROM l
    UNION ALL SELECT card_id, impulse_label, 5, 'high_zscore', CAST(amt_zscore > 1.5 AS INTEGER) FROM l
    UNION ALL SELECT card_id, impulse_label, 6, 'impulse_category', is_impulse_cat FROM l
),
c AS (
    SELECT card_id, place, trigger, sum(impulse_label) AS flagged, sum(fire * impulse_label) AS fired,
           sum(fire * impulse_label) * count(*) - sum(fire) * sum(impulse_label) AS lead
    FROM t GROUP BY ALL HAVING sum(impulse_label) > 0
),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY lead DESC, fired DESC, place) = 1),
p AS (SELECT cc_num, CASE WHEN mean_risk_score >= 60 THEN 'HIGH' WHEN mean_risk_score >= 35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier FROM card_risk_profiles)
SELECT p.cc_num, p.risk_tier, CAST(coalesce(k.flagged, 0) AS BIGINT) AS impulse_count, k.trigger AS key_trigger, 100.0 * k.fired / k.flagged AS trigger_pct,
       (SELECT list(n.nudge ORDER BY n.nudge_no) FROM nudge_catalogue n WHERE n.risk_tier = p.risk_tier) AS nudges
FROM p LEFT JOIN k ON k.card_id = p.cc_num
