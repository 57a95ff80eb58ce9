-- Every rule feature of every cleaned row, from plain per-card windows.
WITH clean AS (@cleaned_feed),
keyed AS (
    SELECT *,
        CAST(epoch(ts) AS BIGINT) AS ts_unix,
        CAST(hour(ts) AS INTEGER) AS hour,
        CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek,
        CAST(day(ts) AS INTEGER) AS day,
        CAST(month(ts) AS INTEGER) AS month,
        CAST(isodow(ts) IN (6, 7) AS INTEGER) AS is_weekend,
        CAST(hour(ts) IN (21, 22, 23) AS INTEGER) AS is_night,
        CAST(hour(ts) IN (0, 1, 2) AS INTEGER) AS is_late_night,
        CAST(day(ts) >= 25 AS INTEGER) AS is_end_of_month,
        CAST(category IN ('entertainment', 'food_dining', 'misc_net', 'misc_pos', 'shopping_net', 'shopping_pos') AS INTEGER) AS is_impulse_cat,
        CAST(category IN ('gas_transport', 'grocery_net', 'grocery_pos', 'health_fitness', 'home') AS INTEGER) AS is_essential_cat,
        CAST(round(amt * 100) AS HUGEINT) AS amt_cents
    FROM clean
),
win AS (
    SELECT *,
        row_number() OVER w AS seq_no,
        count(*) OVER (PARTITION BY card_id) AS n_in_card,
        avg(amt) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7,
        coalesce(stddev_samp(amt) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS rolling_std_7,
        avg(amt) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_mean_30,
        coalesce(stddev_samp(amt) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS rolling_std_30,
        avg(is_impulse_cat) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS impulse_cat_ratio_last10,
        coalesce(ts_unix - lag(ts_unix) OVER w, 0) AS time_since_last_txn,
        avg(amt) FILTER (WHERE day < 25) OVER (PARTITION BY card_id) AS eom_baseline,
        sum(amt_cents) FILTER (WHERE day < 25) OVER (PARTITION BY card_id) AS base_cents,
        count(*) FILTER (WHERE day < 25) OVER (PARTITION BY card_id) AS base_n,
        avg(amt) OVER (PARTITION BY card_id) AS card_mean_spend,
        coalesce(stddev_samp(amt) OVER (PARTITION BY card_id), 0) AS card_std_spend
    FROM keyed
    WINDOW w AS (PARTITION BY card_id ORDER BY ts, txn_id)
)
SELECT win.*,
    (SELECT count(*) FROM keyed k2
      WHERE k2.card_id = win.card_id
        AND k2.ts_unix > win.ts_unix - 21600
        AND (k2.ts < win.ts OR (k2.ts = win.ts AND k2.txn_id <= win.txn_id))) AS txn_velocity_6h,
    (amt - rolling_mean_30) / (rolling_std_30 + 0.00001) AS amt_zscore,
    CAST(time_since_last_txn < 300 AS INTEGER) AS rapid_repeat,
    CAST(day >= 25 AND base_n > 0 AND amt_cents * base_n * 2 > base_cents * 3 AS INTEGER) AS eom_spike,
    CAST(gender = 'M' AS INTEGER) AS gender_enc
FROM win
