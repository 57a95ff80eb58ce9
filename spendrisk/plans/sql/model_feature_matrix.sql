-- The 24 model features as doubles (missing as 0) and the rule label of every cleaned row.
WITH l AS (@labelled_feed),
codes AS (SELECT category, row_number() OVER (ORDER BY category) - 1 AS category_enc FROM (SELECT DISTINCT category FROM l))
SELECT CAST(txn_id AS BIGINT) AS txn_id,
    CAST(amt AS DOUBLE) AS amt, CAST(hour AS DOUBLE) AS hour, CAST(dayofweek AS DOUBLE) AS dayofweek,
    CAST(day AS DOUBLE) AS day, CAST(is_weekend AS DOUBLE) AS is_weekend, CAST(is_night AS DOUBLE) AS is_night,
    CAST(is_late_night AS DOUBLE) AS is_late_night, CAST(is_end_of_month AS DOUBLE) AS is_end_of_month,
    CAST(is_impulse_cat AS DOUBLE) AS is_impulse_cat, CAST(is_essential_cat AS DOUBLE) AS is_essential_cat,
    CAST(rolling_mean_7 AS DOUBLE) AS rolling_mean_7, CAST(rolling_std_7 AS DOUBLE) AS rolling_std_7,
    CAST(rolling_mean_30 AS DOUBLE) AS rolling_mean_30, CAST(rolling_std_30 AS DOUBLE) AS rolling_std_30,
    CAST(amt_zscore AS DOUBLE) AS amt_zscore, CAST(txn_velocity_6h AS DOUBLE) AS txn_velocity_6h,
    CAST(impulse_cat_ratio_last10 AS DOUBLE) AS impulse_cat_ratio_last10,
    CAST(time_since_last_txn AS DOUBLE) AS time_since_last_txn, CAST(rapid_repeat AS DOUBLE) AS rapid_repeat,
    CAST(eom_spike AS DOUBLE) AS eom_spike, CAST(card_mean_spend AS DOUBLE) AS card_mean_spend,
    CAST(card_std_spend AS DOUBLE) AS card_std_spend, CAST(gender_enc AS DOUBLE) AS gender_enc,
    CAST(codes.category_enc AS DOUBLE) AS category_enc, CAST(impulse_label AS INTEGER) AS impulse_label
FROM l JOIN codes USING (category)
