"""Byte-level BPE in batched numpy merge rounds.

The symbols of many words lie in one flat array. A round looks up every
neighbouring pair by binary search in the sorted pair keys of the vocabulary,
takes the lowest-ranked pair of each word and merges all its occurrences, left
to right. Words without a mergeable pair leave the array. Each distinct word
is merged once and then looked up.

Ids are kept as binary columns of little-endian unsigned 32-bit integers, which
Spark can measure, cut and hash without Python. A null text has no ids and
decodes to the empty text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType

from spendrisk.llm.batches import WordIds, extended, slices, texts

# How the byte-level pre-tokenizer splits text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNMERGEABLE = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        letters = byte_characters()
        as_byte = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.first = np.array([vocab[c] for c in letters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.bytes_of = [b""] * self.size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known = WordIds(self.word_ids)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has."""
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        while len(symbols):
            pair = np.append(symbols[:-1] * self.size + symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word == np.append(word[1:], -1))
            rank = np.where(known, self.ranks[at], UNMERGEABLE)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(begins, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            open_ = lowest != UNMERGEABLE
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            hits = np.flatnonzero((rank == lowest) & open_)
            if not len(hits):
                break
            # In a run such as "aaa" the pairs overlap: every second one counts.
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            open_[hits + 1] = False
            symbols, word = symbols[open_], word[open_]
        word = np.concatenate([np.empty(0, np.int64), *done_words])
        order = np.argsort(word, kind="stable")
        return np.concatenate([np.empty(0, np.int64), *done_symbols])[order].astype(np.uint32), np.bincount(word, minlength=len(words))

    def split(self, text: str) -> list[str]:
        """Words of a text; a special token is a word of its own."""
        if self.specials is None or not any(s in text for s in self.special):
            return self.words.findall(text)
        parts = self.specials.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.words.findall(part))]

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge``, with special tokens as single ids."""
        ids, lengths = self.merge([w.encode() for w in words])
        if found := [k for k, w in enumerate(words) if w in self.special]:
            starts = np.cumsum(lengths) - lengths
            kept = np.ones(len(ids), dtype=bool)
            for k in found:
                ids[starts[k]] = self.special[words[k]]
                kept[starts[k] + 1 : starts[k] + lengths[k]] = False
                lengths[k] = 1
            ids = ids[kept]
        return ids, lengths

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        return self.known.of_texts([self.split(t) for t in batch])

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that aren't UTF-8 become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the binary column ``ids``: the text's token ids. Replaces a column of that name."""
    kept = docs.drop(ids)
    if text == ids:
        raise ValueError("the ids need a column of their own")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(path)
        for batch in batches:
            for part in slices(batch, text):
                found = [x.tobytes() for x in bpe.encode(texts(part, text))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, ids])

    return kept.mapInArrow(run, extended(kept, **{ids: BinaryType()}))


def decode(tokens: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text`` that the ids stand for. Replaces a column of that name."""
    kept = tokens.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(path)
        for batch in batches:
            for part in slices(batch, ids):
                found = [bpe.decode(np.frombuffer(x or b"", dtype="<u4")) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, text])

    return kept.mapInArrow(run, extended(kept, **{text: StringType()}))


def round_trip_digests(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass, keeping only the counts and digests.

    Returns doc_id, n_tokens, and the SHA-256 of the ids and of the decoded text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(path)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for part in slices(batch, text):
                ids = bpe.encode(texts(part, text))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([sha(x.tobytes()) for x in ids], pa.string()),
                        pa.array([sha(bpe.decode(x).encode()) for x in ids], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", text).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
