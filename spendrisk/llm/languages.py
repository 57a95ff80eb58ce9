"""Language identification of documents that may mix languages.

Each word has a likelihood under every language, from character trigrams. Words
of a document are drawn from a mixture of languages whose shares are found by
expectation maximisation. Starting from all languages, the one with the smallest
share is taken out again and again; the set with the best likelihood, less a
penalty for each language in it, is the document's.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from spendrisk.llm.batches import extended, slices, texts

UNDETERMINED = "und"
BUCKETS = 1 << 16
SLICE_BYTES = 1_000_000


@functools.cache
def letter_table() -> np.ndarray:
    """The lower-case code of every letter, and a blank for any other code point."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, and the positions of the letters."""
    codes = letter_table()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    at = np.flatnonzero(codes != 32)
    joint = (codes[at - 1] * np.uint32(0x9E3779B1) + codes[at]) * np.uint32(0x85EBCA77) + codes[at + 1]
    return ((joint ^ (joint >> np.uint32(15))) * np.uint32(0xC2B2AE3D) >> np.uint32(16)).astype(np.int64), at


@dataclass
class LanguageModel:
    """Log probability of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    log_p: np.ndarray
    rounds: int = 5

    def word_likelihoods(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each word under each language, and the text it stands in."""
        gram, at = trigrams("\n".join(batch))
        if not len(at):
            return np.empty((0, len(self.languages))), np.empty(0, dtype=np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1) != 1)
        ends = np.cumsum([len(t) + 1 for t in batch])
        return np.add.reduceat(self.log_p[gram], first, axis=0), np.searchsorted(ends, at[first] - 1, side="right")

    def mixtures(self, batch: list[str]) -> np.ndarray:
        """Share of each language in each text; all zero for a text without letters."""
        words, text = self.word_likelihoods(batch)
        best = np.zeros((len(batch), len(self.languages)))
        if not len(words):
            return best
        first = np.flatnonzero(np.diff(text, prepend=-1))
        present, size = text[first], np.diff(first, append=len(text))
        # Languages lie along the first axis from here on: sums over them are then sums of rows.
        odds = np.exp(words - words.max(axis=1, keepdims=True)).T.copy()
        kept = np.ones((len(self.languages), len(first)), dtype=bool)
        share, best_value = kept / np.float32(len(kept)), np.full(len(first), -np.inf)
        while True:
            for _ in range(self.rounds):
                joint = odds * np.repeat(share, size, axis=1)
                joint /= joint.sum(axis=0) + np.float32(1e-30)
                share = np.add.reduceat(joint, first, axis=1) / size.astype(np.float32)
            fit = np.add.reduceat(np.log((odds * np.repeat(share, size, axis=1)).sum(axis=0) + np.float32(1e-30)), first)
            value = fit - 0.5 * np.log(size + 1) * kept.sum(axis=0)
            better = value > best_value
            best[present[better]], best_value[better] = share[:, better].T, value[better]
            several = np.flatnonzero(kept.sum(axis=0) > 1)
            if not len(several):
                return best
            kept[np.where(kept, share, np.inf).argmin(axis=0)[several], several] = False
            # The languages left begin with their shares so far, none of them at zero.
            share = np.where(kept, share + np.float32(0.01), np.float32(0))
            share /= share.sum(axis=0)


def train(labelled: DataFrame, texts_per_language: int = 2_000) -> LanguageModel | None:
    """Fit a model on whole texts of ``labelled`` (doc_id, text, lang); None without any.

    About ``texts_per_language`` texts of each language are used, picked by a hash of
    their ids; trigrams are counted where the texts lie.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().withColumn("share", F.lit(float(texts_per_language)) / F.col("count"))
    picked = labelled.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                total = seen.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                total += np.bincount(trigrams(text)[0], minlength=BUCKETS)
        for lang, total in seen.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(total[gram])], ["lang", "gram", "n"])

    found = picked.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return None
    total = np.full((BUCKETS, len(languages)), 0.1)
    column = np.searchsorted(languages, found["lang"].to_pylist())
    total[found["gram"].to_numpy(), column] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(total / total.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score and languages, replacing columns of those names.

    ``lang_pred`` is the language with the largest share of the text's words,
    ``score`` that share, and ``languages`` the share of every language in the
    chosen set. A null text or one without a letter is ``und`` with score 0, and so
    is every text if there was nothing to learn from.
    """
    docs = docs.drop("lang_pred", "score", "languages")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "languages": F.expr("cast(map() as map<string, double>)")})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*shared.value.languages, UNDETERMINED]
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                shares = shared.value.mixtures(texts(part, "text"))
                top = np.where(shares.any(axis=1), shares.argmax(axis=1), len(names) - 1)
                mixed = [[(names[k], row[k]) for k in np.flatnonzero(row)] for row in shares]
                made = [
                    pa.array([names[k] for k in top], pa.string()),
                    pa.array(np.minimum(shares.max(axis=1), 1.0)),
                    pa.array(mixed, pa.map_(pa.string(), pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, "lang_pred", "score", "languages"])

    schema = extended(docs, lang_pred=StringType(), score=DoubleType(), languages=MapType(StringType(), DoubleType()))
    return docs.mapInArrow(run, schema)
