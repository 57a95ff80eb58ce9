-- Rule-label share and mean score per ten-point band of the exported score.
WITH b AS (SELECT least(CAST(floor(impulse_risk_score / 10) AS INTEGER), 9) AS band, impulse_label, impulse_risk_score FROM txn_scores),
g AS (SELECT CAST(range AS INTEGER) AS band FROM range(10))
SELECT g.band, g.band * 10.0 AS band_lo, g.band * 10.0 + 10.0 AS band_hi, CAST(count(b.band) AS BIGINT) AS n,
       100.0 * avg(b.impulse_label) AS impulse_pct, avg(b.impulse_risk_score) AS mean_score
FROM g LEFT JOIN b ON b.band = g.band GROUP BY g.band ORDER BY g.band
