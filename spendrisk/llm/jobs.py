"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm import bpe, filter_audit, languages, licenses, near_duplicates, packing, quality_trees, secrets, sharding, vector_links, warc, whitening
from spendrisk.llm.batches import tokenizer_file
from spendrisk.session import checkpoint_dir, stash

SHARDS = [f"shard-{k:04d}" for k in range(256)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """One document in three, which no model of these jobs learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the secrets in every document, with counts of those of known form."""
    docs = _table(spark, data_dir, "documents")
    model = secrets.fit_model(secrets.random_strings(spark).union(secrets.ordinary_words(docs)))
    found = secrets.find_secrets(docs.select("doc_id", "text"), model)
    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that each document names."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.document_licenses(docs, licenses.fit_model(licenses.training_rows(docs)))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    return sharding.assign_shards(_table(spark, data_dir, "documents").select("doc_id"), F.col("doc_id"), SHARDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links among the vectors of each label."""
    return vector_links.vector_links(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(F.col("doc_id"))
    model = languages.train(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and links of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and report each capture."""
    path = f"{checkpoint_dir(spark)}/spendrisk-archives-{uuid.uuid4().hex[:12]}"
    warc.write_pages(_table(spark, data_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    found = warc.captures(warc.read_records(spark, path)).select(
        "record_id",
        F.regexp_extract(F.get("metadata.fields", F.lit(0)), r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        "refers_to",
    )
    found = stash(found, "captures")  # so that the archives are parsed once
    named = found.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("response_page"))
    return found.join(named, "refers_to", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("response_page").alias("refers_to"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters keep, remove and cost at each step of every order, per language."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of every vector, scaled to variance 1."""
    made = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return made.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", _held_out(F.col("doc_id")).alias("held_out"))
    trees = quality_trees.fit_quality(docs.where(~F.col("held_out")), _table(spark, data_dir, "labels"))
    scored = quality_trees.score_quality(docs, trees)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
