"""Clean a document table and pack it into training sequences, stage by stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm import languages, near_duplicates, packing, secrets
from spendrisk.llm.batches import tokenizer_file
from spendrisk.session import checkpoint_dir


def _set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, with all others inside ``others``, where no operator meets their names."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("others"))


def _put_back(docs: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The given columns, after ``_set_apart`` with the same ``used`` ones."""
    return docs.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in columns])


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language, and fill in a missing ``lang``.

    If no document is labelled, those with a letter stay, without a language.
    """
    used = ("doc_id", "text", "lang")
    model = languages.train(docs.select(*used))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = languages.identify(_set_apart(docs, *used), model).where(F.col("lang_pred") != languages.UNDETERMINED)
    return _put_back(named.withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns, *used)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    used = ("doc_id", "text")
    return _put_back(near_duplicates.drop_near_duplicates(_set_apart(docs, *used)), docs.columns, *used)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count ``n_chars`` again where there is such a column."""
    used = ("doc_id", "text")
    model = secrets.fit_model(secrets.random_strings(spark).union(secrets.ordinary_words(docs)))
    clean = _put_back(secrets.redact(secrets.find_secrets(_set_apart(docs, *used), model)), docs.columns, *used)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids, in sequences of 2,048."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder, writing each result for the next."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    path = f"{checkpoint_dir(spark)}/spendrisk-corpus-{uuid.uuid4().hex[:12]}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
