-- Balanced class weights from the training rows of the stratified split.
WITH l AS (@labelled_feed),
r AS (
    SELECT impulse_label,
        row_number() OVER (PARTITION BY impulse_label ORDER BY md5('42:' || CAST(txn_id AS VARCHAR)), txn_id) AS rn,
        count(*) OVER (PARTITION BY impulse_label) AS m
    FROM l),
t AS (SELECT impulse_label, count(*) AS n FROM r WHERE rn > round_even(0.2 * m, 0) GROUP BY impulse_label)
SELECT CAST(impulse_label AS INTEGER) AS impulse_label, CAST(n AS BIGINT) AS n_train,
       (SELECT sum(n) FROM t) / ((SELECT count(*) FROM t) * n) AS weight
FROM t
