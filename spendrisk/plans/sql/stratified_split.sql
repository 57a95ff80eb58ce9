-- Per label class of size m, the first round(0.2 m) rows by MD5 of '42:<txn_id>' are test rows.
WITH l AS (@labelled_feed),
r AS (
    SELECT txn_id, impulse_label,
        row_number() OVER (PARTITION BY impulse_label ORDER BY md5('42:' || CAST(txn_id AS VARCHAR)), txn_id) AS rn,
        count(*) OVER (PARTITION BY impulse_label) AS m
    FROM l)
SELECT CAST(txn_id AS BIGINT) AS txn_id, CAST(impulse_label AS INTEGER) AS impulse_label,
       CAST(rn <= round_even(0.2 * m, 0) AS INTEGER) AS is_test
FROM r
