"""Pack tokenised documents into training sequences: concatenate and cut.

All documents form one long run of tokens, cut into windows of equal length, so
only the last sequence can be short. Two passes find each document's place
without moving it: the first tokenises every partition and counts its tokens,
a running sum over those totals gives each partition's offset, and the second
cuts the documents at the window boundaries. A document that crosses a boundary
leaves one piece on either side.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendrisk.llm.batches import WordIds, slices, spread, texts
from spendrisk.session import stash


class WordEncoder:
    """Ids of words as a tokenizer with word-end tokens gives them.

    Words of letters are joined by blanks and encoded together, which is several
    times faster than one by one; their word-end tokens part them again. A final
    comma or full stop is a word of its own.
    """

    def __init__(self, model: Tokenizer):
        self.model = model
        suffix = json.loads(model.to_str())["model"]["end_of_word_suffix"]
        vocab = model.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self.letters = WordIds(self.together)

    def apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.model.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.array([len(x) for x in found], dtype=np.int64)
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(lengths.sum())), lengths

    def together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.array([w.isalpha() or w in (".", ",") for w in words], dtype=bool)
        order = np.append(np.flatnonzero(plain), np.flatnonzero(~plain))
        joined = [words[k] for k in order[: plain.sum()]]
        ids, _ = self.apart([" ".join(joined[k : k + 500]) for k in range(0, len(joined), 500)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(joined):
            return self.apart(words)
        others, other_lengths = self.apart([words[k] for k in order[len(joined) :]])
        lengths, starts = np.empty((2, len(words)), dtype=np.int64)
        lengths[order] = np.append(np.diff(ends, prepend=0), other_lengths)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.append(ids, others)[spread(starts, lengths)], lengths

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each has."""
        parts, first = [], []
        for word in words:
            first.append(len(parts))
            stem = word[:-1] if word[-1:] in (".", ",") else word
            if stem.isalpha() and "Σ" not in stem:  # whose lower case depends on its place
                parts.append(stem.lower())
                if len(stem) < len(word):
                    parts.append(word[-1])
            else:
                parts.append(word)
        ids, lengths = self.letters.of_words(parts)
        return ids, np.add.reduceat(lengths, first)


def tokenise(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of each document and its place among those of its partition.

    ``tokenizer`` is the file of a BPE with word-end tokens whose pre-tokenizer drops
    white space, so texts can be cut at blanks and each distinct word encoded once. A null text counts as
    empty and has the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = WordIds(WordEncoder(Tokenizer.from_file(tokenizer)).encode)
        end, here = np.array([end_id], dtype=np.uint32), 0
        partition = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [np.append(x, end) for x in known.of_texts([t.replace("\n", " ").split(" ") for t in texts(part, "text")])]
                ends = here + np.cumsum([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.full(len(ids), partition), pa.int32()),
                        pa.array([here, *ends[:-1]], pa.int64()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "partition", "before", "ids"],
                )
                here = int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, partition int, before long, ids binary")


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, laid end to end in sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before the
    piece), length, doc_tokens (with the end id), sequence_id, offset (place in
    the sequence) and ids (little-endian unsigned 32-bit integers). Repeated
    documents are packed as often as they occur; no documents give no pieces.
    """
    tokens = stash(tokenise(docs, tokenizer, end_id), "tokens").withColumn("n", (F.octet_length("ids") / 4).cast("long"))
    totals = tokens.groupBy("partition").agg(F.sum("n").alias("total"))
    running = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # One row per input partition, whatever the partitions hold.
    offsets = totals.select("partition", F.coalesce(F.sum("total").over(running), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(offsets), "partition").withColumn("at", F.col("base") + F.col("before"))

    def piece(sequence):
        start = F.greatest(sequence * window - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * window - F.col("at"), F.col("n"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * window).alias("offset"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
        )

    first, last = F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("n") - 1) / window)
    pieces = placed.select("doc_id", F.col("n").alias("doc_tokens"), F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
    return pieces.select("doc_id", "doc_tokens", "piece.*")
