"""How five text filters interact: what each removes alone, after others and on average.

Every document becomes a 32-bit word with one bit per subset of the filters, set
where the document survives all filters of that subset. Carry-save adders count the
set bits of many words at once, per part and label. Those 32 counts say what any
order of the filters keeps and removes, so the texts are read once for all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.session import stash

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: For each filter the word of a document that fails it alone: it survives the subsets without that filter.
FAILS_ONE = [sum(1 << subset for subset in range(SUBSETS) if not subset >> k & 1) for k in range(len(FILTERS))]


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters A to D.

    A: fewer than 200 words; B: less than half of the words distinct; C: more than 3%
    capitals A to Z; D: a character typical of junk. Words are runs of anything but
    ASCII white space, and case counts.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 3,
        text.rlike(r"[#$%&*|]"),
    ]


def survival_word(failures: list[Column]) -> Column:
    """The word of a document, given which filters it fails."""
    words = [F.when(failed, F.lit(word)).otherwise(F.lit((1 << SUBSETS) - 1)) for failed, word in zip(failures, FAILS_ONE)]
    return reduce(Column.bitwiseAND, words)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the unsigned 32-bit words have each bit set.

    A carry-save adder turns three words of one weight into one of that weight and one
    of twice the weight, for all 32 bits at once, until one word is left per weight.
    """
    counts, weight = np.zeros(SUBSETS, dtype=np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        if len(words) == 2:
            carries.append(words[:1] & words[1:])
            words = words[:1] ^ words[1:]
        counts += weight * (words[0] >> np.arange(SUBSETS, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(judged: DataFrame, marks: list[str]) -> DataFrame:
    """part, subset, n and one count per mark: the documents that survive each subset of the filters.

    ``judged`` has part, word and the boolean columns ``marks``; bit k of ``subset`` stands
    for filter k.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            words = batch.column("word").to_numpy().astype(np.uint32)[order]
            chosen = [words, *[words * batch.column(m).to_numpy(zero_copy_only=False)[order] for m in marks]]
            bounds = np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
            for part, start, end in zip(parts.dictionary, bounds, bounds[1:]):
                counts = [pa.array(bit_counts(w[start:end])) for w in chosen]
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * SUBSETS, pa.string()), pa.array(range(SUBSETS), pa.int32()), *counts], names)

    names = ["part", "subset", "n", *marks]
    schema = "part string, subset int, n long" + "".join(f", {m} long" for m in marks)
    counted = judged.select("part", "word", *marks).mapInArrow(count, schema)
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in names[2:]])


def order_report(survivors: DataFrame, marks: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    kept, removed and ``<mark>_lost`` count documents after and at the step; redundant
    ones fail its filter but are gone before, unique_fails fail no other filter, and
    shapley sums what the filter removes over all orders.
    """
    everything = F.array_sort(F.collect_list(F.struct("subset", "n", *marks)))
    steps = []
    for k in range(len(FILTERS)):
        # Bits of the filters before this step, and of its own.
        before, own = (sum(F.when(F.contains(letters, F.lit(name)), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)) for letters in (F.substring("filter_order", 1, k), F.substring("filter_order", k + 1, 1)))
        steps.append(F.struct(F.lit(k + 1).alias("step"), before.alias("before"), own.alias("own")))
    rows = (
        survivors.groupBy("part")
        .agg(everything.alias("counts"))
        .withColumn("filter_order", F.explode(F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])))
        .select("part", "counts", "filter_order", F.inline(F.array(*steps)))
    )
    left = lambda subset, column="n": F.col("counts")[subset][column]
    after, full = F.col("before") + F.col("own"), SUBSETS - 1
    removed = left(F.col("before")) - left(after)
    return rows.select(
        "part",
        "filter_order",
        "step",
        left(after).alias("kept"),
        removed.alias("removed"),
        (left(F.lit(0)) - left(F.col("own")) - removed).alias("redundant"),
        (left(full - F.col("own")) - left(F.lit(full))).alias("unique_fails"),
        *[(left(F.col("before"), m) - left(after, m)).alias(f"{m}_lost") for m in marks],
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``order_report`` of the filters A to E over whole documents, per language.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic. Filter E
    removes a text that a smaller doc_id also has; rows without an id come after all
    others. A null text counts as empty and a null lang as the empty text. Documents
    without a label count as neither good nor toxic, and of several labels any 1
    counts. No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    judged = stash(
        docs.select(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            *[failed.alias(f"fails_{name}") for name, failed in zip(FILTERS, text_failures(text))],
        ),
        "judged-texts",
    )
    # Joined by id, a text that a third of the rows share is spread like any other.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True)).alias("first")
    same = F.col("judged.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("judged.digest") == F.col("first.digest"))
    known = labels.groupBy("doc_id").agg(*[F.max(F.col(c).eqNullSafe(1)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    joined = judged.alias("judged").join(first, same, "left").select("judged.*", "is_first").join(known, "doc_id", "left")
    failures = [*[F.col(f"fails_{name}") for name in FILTERS[:-1]], F.col("is_first").isNull()]
    words = joined.select("part", survival_word(failures).alias("word"), *[F.coalesce(m, F.lit(False)).alias(m) for m in ("good", "toxic")])
    return order_report(subset_survivors(words, ["good", "toxic"]), ["good", "toxic"])
