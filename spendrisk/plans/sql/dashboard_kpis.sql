-- Headline figures of the dashboard from the two exports.
WITH p AS (
    SELECT CAST(count(*) FILTER (WHERE risk_tier = 'HIGH') AS BIGINT) AS high_cards,
           CAST(count(*) FILTER (WHERE risk_tier = 'MEDIUM') AS BIGINT) AS medium_cards,
           CAST(count(*) FILTER (WHERE risk_tier = 'LOW') AS BIGINT) AS low_cards,
           100.0 * avg(impulse_ratio) AS avg_impulse_rate
    FROM card_risk_profiles),
s AS (
    SELECT CAST(count(*) AS BIGINT) AS total_txns,
           CAST(count(*) FILTER (WHERE impulse_label = 1) AS BIGINT) AS impulse_txns,
           coalesce(sum(amt) FILTER (WHERE impulse_label = 1), 0) AS impulse_spend,
           coalesce(sum(amt), 0) AS total_spend
    FROM txn_scores)
SELECT total_txns, impulse_txns, avg_impulse_rate, high_cards, medium_cards, low_cards, impulse_spend, total_spend,
       CASE WHEN total_spend <> 0 THEN 100.0 * impulse_spend / total_spend END AS impulse_spend_pct
FROM s, p
