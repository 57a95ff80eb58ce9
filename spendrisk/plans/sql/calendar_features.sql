-- Calendar parts, timing flags and epoch seconds of every cleaned row.
WITH f AS (@card_features)
SELECT CAST(txn_id AS BIGINT) AS txn_id, hour, dayofweek, day, month, is_weekend, is_night, is_late_night,
       is_end_of_month, CAST(ts_unix AS BIGINT) AS ts_unix
FROM f
