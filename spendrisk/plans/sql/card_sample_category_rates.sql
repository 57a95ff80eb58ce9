-- Category shares over the cards whose MD5 starts with 0 or 1, labels from all cards.
WITH l AS (@labelled_feed)
SELECT category, CAST(count(*) AS BIGINT) AS txn_count, 100.0 * avg(impulse_label) AS impulse_pct,
       CAST(count(DISTINCT card_id) AS BIGINT) AS n_cards
FROM l WHERE substr(md5(CAST(card_id AS VARCHAR)), 1, 1) IN ('0', '1')
GROUP BY category
