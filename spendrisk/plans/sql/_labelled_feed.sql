-- Cleaned rows with every feature, the six criteria and the rule label.
WITH f AS (@card_features),
c AS (
    SELECT *,
        is_impulse_cat AS c_impulse_cat,
        CAST(amt_zscore > 1.5 AS INTEGER) AS c_high_zscore,
        CAST(is_night = 1 OR is_weekend = 1 AS INTEGER) AS c_night_or_weekend,
        CAST(txn_velocity_6h >= 3 AS INTEGER) AS c_velocity,
        rapid_repeat AS c_rapid_repeat,
        eom_spike AS c_eom_spike
    FROM f
)
SELECT *,
    CAST(c_impulse_cat + c_high_zscore + c_night_or_weekend + c_velocity + c_rapid_repeat + c_eom_spike AS INTEGER) AS impulse_raw_score,
    CAST(c_impulse_cat + c_high_zscore + c_night_or_weekend + c_velocity + c_rapid_repeat + c_eom_spike >= 3 AS INTEGER) AS impulse_label
FROM c
