-- Raw records, cleaned rows, quarantined records and exact distinct cards.
WITH c AS (@cleaned_feed)
SELECT CAST((SELECT count(*) FROM card_txns) AS BIGINT) AS n_records,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM card_txns) - count(*) AS BIGINT) AS n_quarantined,
       CAST(count(DISTINCT card_id) AS BIGINT) AS n_cards
FROM c
