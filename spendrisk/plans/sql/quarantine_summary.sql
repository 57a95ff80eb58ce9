-- Records set aside per reason and their share of all records, every reason listed.
WITH r AS (
    SELECT CASE WHEN cc_num IS NULL THEN 'missing_card'
                WHEN trans_date_trans_time IS NULL THEN 'missing_time'
                WHEN NOT regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  OR try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'unreadable_time'
           END AS reason
    FROM card_txns),
reasons(reason, o) AS (VALUES ('missing_card', 0), ('missing_time', 1), ('unreadable_time', 2))
SELECT reasons.reason, CAST(count(r.reason) AS BIGINT) AS n_records,
       100.0 * count(r.reason) / (SELECT count(*) FROM card_txns) AS pct_of_records
FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason, reasons.o ORDER BY reasons.o
