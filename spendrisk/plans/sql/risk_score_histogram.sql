-- Fifty equal-width bins over the observed score range, the maximum in bin 50.
WITH s AS (SELECT min(impulse_risk_score) AS lo0, max(impulse_risk_score) AS hi0 FROM txn_scores),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s),
b AS (SELECT least(CAST(floor((impulse_risk_score - lo) / ((hi - lo) / 50)) AS BIGINT) + 1, 50) AS bin
      FROM txn_scores, r),
g AS (SELECT range AS bin FROM range(1, 51))
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 50 AS bin_lo, lo + g.bin * (hi - lo) / 50 AS bin_hi,
       CAST(count(b.bin) AS BIGINT) AS n
FROM g CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo, hi ORDER BY g.bin
