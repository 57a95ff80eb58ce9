"""Jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (card_txns.parquet, txn_scores.parquet, ...).
"""
