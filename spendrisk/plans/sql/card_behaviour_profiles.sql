-- Per-card behaviour profile from the rule labels and features.
WITH l AS (@labelled_feed),
n AS (SELECT card_id, category, count(*) AS k FROM l GROUP BY card_id, category),
t AS (SELECT card_id, category AS top_category FROM
        (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY k DESC, category) AS rn FROM n) WHERE rn = 1),
a AS (
    SELECT card_id,
        count(*) AS total_txn_count,
        sum(impulse_label) AS impulse_txn_count,
        sum(round(amt * 100)) / 100.0 AS total_spend,
        coalesce(sum(round(amt * 100)) FILTER (WHERE impulse_label = 1), 0) / 100.0 AS impulse_spend,
        avg(is_night) AS night_txn_pct,
        avg(is_weekend) AS weekend_txn_pct,
        sum(eom_spike) AS eom_spike_count,
        sum(rapid_repeat) AS rapid_repeat_count
    FROM l GROUP BY card_id
)
SELECT CAST(a.card_id AS BIGINT) AS card_id, CAST(impulse_txn_count AS BIGINT) AS impulse_txn_count,
       CAST(total_txn_count AS BIGINT) AS total_txn_count, total_spend, impulse_spend, top_category,
       night_txn_pct, weekend_txn_pct, CAST(eom_spike_count AS BIGINT) AS eom_spike_count,
       CAST(rapid_repeat_count AS BIGINT) AS rapid_repeat_count,
       round_even(impulse_txn_count / total_txn_count * 1000, 0) / 1000 AS impulse_ratio,
       round_even(impulse_spend / (total_spend + 0.00001) * 1000, 0) / 1000 AS impulse_spend_ratio
FROM a JOIN t USING (card_id)
