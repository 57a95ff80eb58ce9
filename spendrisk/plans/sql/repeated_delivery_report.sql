-- trans_num values held by two or more records, and whether all copies agree.
SELECT trans_num, CAST(count(*) AS BIGINT) AS n_records,
       CAST(min(row_index) AS BIGINT) AS first_row_index, CAST(max(row_index) AS BIGINT) AS last_row_index,
       CAST(count(DISTINCT (trans_date_trans_time, cc_num, merchant, category, amt, "first", "last", gender, city,
                            state, zip, lat, long, job, dob, merch_lat, merch_long)) = 1 AS INTEGER) AS identical
FROM card_txns GROUP BY trans_num HAVING count(*) >= 2
