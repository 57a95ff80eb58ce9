-- How often each trigger fires over all rows and over flagged rows.
WITH l AS (@labelled_feed),
t AS (
    SELECT impulse_label, 'night' AS trigger, is_night = 1 AS fire FROM l
    UNION ALL SELECT impulse_label, 'weekend', is_weekend = 1 FROM l
    UNION ALL SELECT impulse_label, 'eom_spike', eom_spike = 1 FROM l
    UNION ALL SELECT impulse_label, 'rapid_repeat', rapid_repeat = 1 FROM l
    UNION ALL SELECT impulse_label, 'high_zscore', amt_zscore > 1.5 FROM l
    UNION ALL SELECT impulse_label, 'impulse_category', is_impulse_cat = 1 FROM l
)
SELECT trigger, 100.0 * avg(CAST(fire AS INTEGER)) AS pct_all,
       100.0 * avg(CAST(fire AS INTEGER)) FILTER (WHERE impulse_label = 1) AS pct_impulse
FROM t GROUP BY trigger
