-- Cleaned rows of card_txns: usable records typed and cleaned, nothing deduplicated.
SELECT
    row_index AS txn_id,
    cc_num AS card_id,
    CAST(try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
    CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amt AS DOUBLE) ELSE 0.0 END AS amt,
    CASE WHEN category IS NULL OR category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>')
         THEN 'nan' ELSE category END AS category,
    CASE WHEN gender IS NULL OR gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>')
         THEN 'nan' ELSE gender END AS gender,
    posted_at,
    dob
FROM card_txns
WHERE cc_num IS NOT NULL
  AND regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
